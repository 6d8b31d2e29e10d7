-- Cosine of every ordered pair of the newest day's 1,000 smallest goods ids.
WITH feats AS (SELECT * FROM ({goods_features}) ORDER BY goods_id LIMIT 1000),
vecs AS (
  SELECT goods_id AS id,
    [goods_weight, market_price, shop_price, integral, sell_number, is_real, is_alone_sale,
     is_shipping, is_delete, is_best, is_new, is_hot, sell_top, is_promote, start_sale,
     is_wap, isshow, is_real_subscribe] AS v
  FROM feats
)
SELECT a.id, b.id AS other_id,
  CASE WHEN list_dot_product(a.v, a.v) = 0 OR list_dot_product(b.v, b.v) = 0 THEN NULL
       ELSE list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) END AS cosine
FROM vecs a, vecs b
