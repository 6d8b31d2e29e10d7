-- Goods added, removed or changed between the two newest snapshot days.
WITH all_days AS ({goods_features_backfill}),
d AS (SELECT max(dt) AS new_day FROM all_days),
n AS (SELECT a.* FROM all_days a, d WHERE a.dt = d.new_day),
o AS (SELECT a.* FROM all_days a, d WHERE a.dt = CAST(CAST(d.new_day AS DATE) - INTERVAL 1 DAY AS DATE)::VARCHAR),
j AS (
  SELECT coalesce(n.goods_id, o.goods_id) AS goods_id,
    CASE WHEN o.goods_id IS NULL THEN 'added'
         WHEN n.goods_id IS NULL THEN 'removed'
         WHEN [o.goods_weight, o.market_price, o.shop_price, o.integral, o.sell_number, o.is_real,
               o.is_alone_sale, o.is_shipping, o.is_delete, o.is_best, o.is_new, o.is_hot,
               o.sell_top, o.is_promote, o.start_sale, o.is_wap, o.isshow, o.is_real_subscribe]
           IS DISTINCT FROM
              [n.goods_weight, n.market_price, n.shop_price, n.integral, n.sell_number, n.is_real,
               n.is_alone_sale, n.is_shipping, n.is_delete, n.is_best, n.is_new, n.is_hot,
               n.sell_top, n.is_promote, n.start_sale, n.is_wap, n.isshow, n.is_real_subscribe]
         THEN 'changed' END AS change
  FROM n FULL OUTER JOIN o ON n.goods_id = o.goods_id
)
SELECT goods_id, change FROM j WHERE change IS NOT NULL
