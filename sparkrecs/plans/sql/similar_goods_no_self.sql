-- Top-3 cosine neighbours among the other goods of the newest day.
WITH feats AS ({goods_features}),
vecs AS (SELECT goods_id AS id, [goods_weight, market_price, shop_price, integral, sell_number, is_real, is_alone_sale, is_shipping, is_delete, is_best, is_new, is_hot, sell_top, is_promote, start_sale, is_wap, isshow, is_real_subscribe] AS v FROM feats),
usable AS (SELECT * FROM vecs WHERE list_dot_product(v, v) > 0),
pairs AS (
  SELECT a.id, b.id AS other,
    round(list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))), 12) AS k
  FROM usable a, usable b WHERE a.id <> b.id
),
ranked AS (
  SELECT id, other, row_number() OVER (PARTITION BY id ORDER BY k DESC, other) AS rn FROM pairs
),
lists AS (
  SELECT id, string_agg(CAST(other AS VARCHAR), ',' ORDER BY rn) AS other_ids
  FROM ranked WHERE rn <= 3 GROUP BY id
)
SELECT u.id, coalesce(l.other_ids, '') AS other_ids
FROM usable u LEFT JOIN lists l ON l.id = u.id
