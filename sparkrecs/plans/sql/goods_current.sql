-- One row per goods: first and last day seen, days seen, latest state.
WITH g AS (SELECT * FROM goods_snapshot WHERE goods_id IS NOT NULL),
span AS (
  SELECT goods_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS days_seen
  FROM g GROUP BY goods_id
),
last_rows AS (
  SELECT g.* FROM g JOIN span s ON s.goods_id = g.goods_id AND g.dt = s.last_dt
),
latest AS (
  SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY goods_id) AS mu FROM last_rows)
  WHERE updated_at = mu
)
SELECT s.goods_id, s.first_dt, s.last_dt, CAST(s.days_seen AS BIGINT) AS days_seen,
  max(l.is_delete) AS is_delete, max(l.shop_price) AS shop_price, max(l.sell_number) AS sell_number
FROM span s JOIN latest l ON l.goods_id = s.goods_id
GROUP BY s.goods_id, s.first_dt, s.last_dt, s.days_seen
