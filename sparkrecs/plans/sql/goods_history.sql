-- Periods of days on which a goods kept its category, store, prices and deletion flag.
WITH days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS d FROM (SELECT DISTINCT dt FROM goods_snapshot)),
newest AS (
  SELECT *, max(updated_at) OVER (PARTITION BY goods_id, dt) AS last FROM goods_snapshot WHERE goods_id IS NOT NULL
),
states AS (
  SELECT goods_id, dt, max(category_id) AS category_id, max(store_id) AS store_id, max(market_price) AS market_price,
    max(shop_price) AS shop_price, max(is_delete) AS is_delete
  FROM newest WHERE updated_at = last GROUP BY goods_id, dt
),
runs AS (
  SELECT s.*, d, d - row_number() OVER (
    PARTITION BY goods_id, category_id, store_id, market_price, shop_price, is_delete ORDER BY d) AS run
  FROM states s JOIN days ON days.dt = s.dt
)
SELECT goods_id, min(dt) AS valid_from, max(dt) AS valid_to, max(d) = (SELECT max(d) FROM days) AS is_current,
  category_id, store_id, market_price, shop_price, is_delete
FROM runs GROUP BY goods_id, category_id, store_id, market_price, shop_price, is_delete, run
