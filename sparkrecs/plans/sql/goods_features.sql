-- Features of the newest valid snapshot day: one row per goods, latest
-- updated_at wins, ties take the largest value, non-numbers become -1.
WITH day AS (
  SELECT max(dt) AS d FROM goods_snapshot
  WHERE regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
rows AS (
  SELECT g.* FROM goods_snapshot g, day WHERE g.dt = day.d AND g.goods_id IS NOT NULL
),
conv AS (
  SELECT goods_id, dt, updated_at,
    coalesce(CASE WHEN regexp_matches(trim(goods_weight, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                      '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN CAST(trim(goods_weight, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END, -1.0) AS goods_weight,
    coalesce(CAST(market_price AS DOUBLE), -1.0) AS market_price,
    coalesce(CAST(shop_price AS DOUBLE), -1.0) AS shop_price,
    coalesce(CAST(integral AS DOUBLE), -1.0) AS integral,
    coalesce(CAST(sell_number AS DOUBLE), -1.0) AS sell_number,
    coalesce(CAST(is_real AS DOUBLE), -1.0) AS is_real,
    coalesce(CAST(is_alone_sale AS DOUBLE), -1.0) AS is_alone_sale,
    coalesce(CAST(is_shipping AS DOUBLE), -1.0) AS is_shipping,
    coalesce(CAST(is_delete AS DOUBLE), -1.0) AS is_delete,
    coalesce(CAST(is_best AS DOUBLE), -1.0) AS is_best,
    coalesce(CAST(is_new AS DOUBLE), -1.0) AS is_new,
    coalesce(CAST(is_hot AS DOUBLE), -1.0) AS is_hot,
    coalesce(CAST(sell_top AS DOUBLE), -1.0) AS sell_top,
    coalesce(CAST(is_promote AS DOUBLE), -1.0) AS is_promote,
    coalesce(CAST(start_sale AS DOUBLE), -1.0) AS start_sale,
    coalesce(CAST(is_wap AS DOUBLE), -1.0) AS is_wap,
    coalesce(CAST(isshow AS DOUBLE), -1.0) AS isshow,
    coalesce(CAST(is_real_subscribe AS DOUBLE), -1.0) AS is_real_subscribe
  FROM rows
),
latest AS (
  SELECT * FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY goods_id) AS mu FROM conv
  ) WHERE updated_at = mu
)
SELECT goods_id,
  max(goods_weight) AS goods_weight, max(market_price) AS market_price,
  max(shop_price) AS shop_price, max(integral) AS integral, max(sell_number) AS sell_number,
  max(is_real) AS is_real, max(is_alone_sale) AS is_alone_sale, max(is_shipping) AS is_shipping,
  max(is_delete) AS is_delete, max(is_best) AS is_best, max(is_new) AS is_new,
  max(is_hot) AS is_hot, max(sell_top) AS sell_top, max(is_promote) AS is_promote,
  max(start_sale) AS start_sale, max(is_wap) AS is_wap, max(isshow) AS isshow,
  max(is_real_subscribe) AS is_real_subscribe, max(dt) AS dt
FROM latest GROUP BY goods_id
