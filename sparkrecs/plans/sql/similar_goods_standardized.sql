-- Neighbour lists over population z-scores of the features.
WITH feats AS (SELECT f.goods_id,
  CASE WHEN s.sd_goods_weight = 0 OR s.sd_goods_weight IS NULL THEN 0.0 ELSE (f.goods_weight - s.m_goods_weight) / s.sd_goods_weight END AS goods_weight,
  CASE WHEN s.sd_market_price = 0 OR s.sd_market_price IS NULL THEN 0.0 ELSE (f.market_price - s.m_market_price) / s.sd_market_price END AS market_price,
  CASE WHEN s.sd_shop_price = 0 OR s.sd_shop_price IS NULL THEN 0.0 ELSE (f.shop_price - s.m_shop_price) / s.sd_shop_price END AS shop_price,
  CASE WHEN s.sd_integral = 0 OR s.sd_integral IS NULL THEN 0.0 ELSE (f.integral - s.m_integral) / s.sd_integral END AS integral,
  CASE WHEN s.sd_sell_number = 0 OR s.sd_sell_number IS NULL THEN 0.0 ELSE (f.sell_number - s.m_sell_number) / s.sd_sell_number END AS sell_number,
  CASE WHEN s.sd_is_real = 0 OR s.sd_is_real IS NULL THEN 0.0 ELSE (f.is_real - s.m_is_real) / s.sd_is_real END AS is_real,
  CASE WHEN s.sd_is_alone_sale = 0 OR s.sd_is_alone_sale IS NULL THEN 0.0 ELSE (f.is_alone_sale - s.m_is_alone_sale) / s.sd_is_alone_sale END AS is_alone_sale,
  CASE WHEN s.sd_is_shipping = 0 OR s.sd_is_shipping IS NULL THEN 0.0 ELSE (f.is_shipping - s.m_is_shipping) / s.sd_is_shipping END AS is_shipping,
  CASE WHEN s.sd_is_delete = 0 OR s.sd_is_delete IS NULL THEN 0.0 ELSE (f.is_delete - s.m_is_delete) / s.sd_is_delete END AS is_delete,
  CASE WHEN s.sd_is_best = 0 OR s.sd_is_best IS NULL THEN 0.0 ELSE (f.is_best - s.m_is_best) / s.sd_is_best END AS is_best,
  CASE WHEN s.sd_is_new = 0 OR s.sd_is_new IS NULL THEN 0.0 ELSE (f.is_new - s.m_is_new) / s.sd_is_new END AS is_new,
  CASE WHEN s.sd_is_hot = 0 OR s.sd_is_hot IS NULL THEN 0.0 ELSE (f.is_hot - s.m_is_hot) / s.sd_is_hot END AS is_hot,
  CASE WHEN s.sd_sell_top = 0 OR s.sd_sell_top IS NULL THEN 0.0 ELSE (f.sell_top - s.m_sell_top) / s.sd_sell_top END AS sell_top,
  CASE WHEN s.sd_is_promote = 0 OR s.sd_is_promote IS NULL THEN 0.0 ELSE (f.is_promote - s.m_is_promote) / s.sd_is_promote END AS is_promote,
  CASE WHEN s.sd_start_sale = 0 OR s.sd_start_sale IS NULL THEN 0.0 ELSE (f.start_sale - s.m_start_sale) / s.sd_start_sale END AS start_sale,
  CASE WHEN s.sd_is_wap = 0 OR s.sd_is_wap IS NULL THEN 0.0 ELSE (f.is_wap - s.m_is_wap) / s.sd_is_wap END AS is_wap,
  CASE WHEN s.sd_isshow = 0 OR s.sd_isshow IS NULL THEN 0.0 ELSE (f.isshow - s.m_isshow) / s.sd_isshow END AS isshow,
  CASE WHEN s.sd_is_real_subscribe = 0 OR s.sd_is_real_subscribe IS NULL THEN 0.0 ELSE (f.is_real_subscribe - s.m_is_real_subscribe) / s.sd_is_real_subscribe END AS is_real_subscribe
FROM ({goods_features}) f, (SELECT
    avg(goods_weight) AS m_goods_weight, stddev_pop(goods_weight) AS sd_goods_weight,
    avg(market_price) AS m_market_price, stddev_pop(market_price) AS sd_market_price,
    avg(shop_price) AS m_shop_price, stddev_pop(shop_price) AS sd_shop_price,
    avg(integral) AS m_integral, stddev_pop(integral) AS sd_integral,
    avg(sell_number) AS m_sell_number, stddev_pop(sell_number) AS sd_sell_number,
    avg(is_real) AS m_is_real, stddev_pop(is_real) AS sd_is_real,
    avg(is_alone_sale) AS m_is_alone_sale, stddev_pop(is_alone_sale) AS sd_is_alone_sale,
    avg(is_shipping) AS m_is_shipping, stddev_pop(is_shipping) AS sd_is_shipping,
    avg(is_delete) AS m_is_delete, stddev_pop(is_delete) AS sd_is_delete,
    avg(is_best) AS m_is_best, stddev_pop(is_best) AS sd_is_best,
    avg(is_new) AS m_is_new, stddev_pop(is_new) AS sd_is_new,
    avg(is_hot) AS m_is_hot, stddev_pop(is_hot) AS sd_is_hot,
    avg(sell_top) AS m_sell_top, stddev_pop(sell_top) AS sd_sell_top,
    avg(is_promote) AS m_is_promote, stddev_pop(is_promote) AS sd_is_promote,
    avg(start_sale) AS m_start_sale, stddev_pop(start_sale) AS sd_start_sale,
    avg(is_wap) AS m_is_wap, stddev_pop(is_wap) AS sd_is_wap,
    avg(isshow) AS m_isshow, stddev_pop(isshow) AS sd_isshow,
    avg(is_real_subscribe) AS m_is_real_subscribe, stddev_pop(is_real_subscribe) AS sd_is_real_subscribe
  FROM ({goods_features})) s),
vecs AS (SELECT goods_id AS id, [goods_weight, market_price, shop_price, integral, sell_number, is_real, is_alone_sale, is_shipping, is_delete, is_best, is_new, is_hot, sell_top, is_promote, start_sale, is_wap, isshow, is_real_subscribe] AS v FROM feats),
usable AS (SELECT * FROM vecs WHERE list_dot_product(v, v) > 0),
pairs AS (
  SELECT a.id, b.id AS other,
    round(list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 12) AS k
  FROM usable a, usable b
),
ranked AS (
  SELECT id, other, row_number() OVER (PARTITION BY id ORDER BY k DESC, other) AS rn FROM pairs
),
lists AS (
  SELECT id, string_agg(CAST(other AS VARCHAR), ',' ORDER BY rn) AS other_ids
  FROM ranked WHERE rn <= 3 GROUP BY id
)
SELECT u.id, l.other_ids AS other_ids
FROM usable u JOIN lists l ON l.id = u.id
