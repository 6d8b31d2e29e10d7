-- The 10 goods with the most distinct users per hour window.
WITH h AS (
  SELECT goods_id, date_trunc('hour', ts) AS window_start, count(DISTINCT user_id) AS users
  FROM shop_events
  WHERE goods_id IS NOT NULL AND user_id IS NOT NULL
    AND ingested_at <= date_trunc('hour', ts) + INTERVAL 2 HOUR
  GROUP BY 1, 2
)
SELECT window_start, CAST(rn AS INTEGER) AS rank, goods_id, users FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY users DESC, goods_id) AS rn FROM h
) WHERE rn <= 10
