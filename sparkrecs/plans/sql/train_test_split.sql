-- Pairs with an event before the cut-off train (pref = those events); the rest are held out.
WITH a AS (
  SELECT user_id, goods_id,
    count(DISTINCT CASE WHEN ts < TIMESTAMP '2024-01-05 00:00:00' THEN event_id END) AS n
  FROM shop_events WHERE user_id IS NOT NULL AND goods_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, goods_id, CASE WHEN n > 0 THEN 'train' ELSE 'test' END AS side,
  CASE WHEN n > 0 THEN CAST(n AS DOUBLE) END AS pref
FROM a
