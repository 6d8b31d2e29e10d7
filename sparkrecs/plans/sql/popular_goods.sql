-- The 10 goods with the most distinct users.
WITH u AS (
  SELECT goods_id, count(DISTINCT user_id) AS users FROM shop_events
  WHERE user_id IS NOT NULL AND goods_id IS NOT NULL GROUP BY goods_id
)
SELECT CAST(rn AS INTEGER) AS rank, goods_id, CAST(users AS BIGINT) AS users FROM (
  SELECT *, row_number() OVER (ORDER BY users DESC, goods_id) AS rn FROM u
) WHERE rn <= 10
