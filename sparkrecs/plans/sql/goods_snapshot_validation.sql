-- Rows per snapshot day and defect.
WITH t AS (
  SELECT *,
    row_number() OVER (PARTITION BY goods_id, dt, category_id, store_id, goods_classify,
      book_amount, goods_name, goods_weight, market_price, shop_price, integral, sell_number,
      is_real, is_alone_sale, is_shipping, is_delete, is_best, is_new, is_hot, sell_top,
      is_promote, start_sale, is_wap, isshow, is_real_subscribe, updated_at) AS copy_no,
    max(updated_at) OVER (PARTITION BY goods_id, dt) AS latest
  FROM goods_snapshot
),
r AS (
  SELECT dt, 'null_goods_id' AS reason FROM t WHERE goods_id IS NULL
  UNION ALL SELECT dt, 'bad_weight' FROM t WHERE goods_weight IS NOT NULL AND NOT regexp_matches(
    trim(goods_weight, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
    '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  UNION ALL SELECT dt, 'null_measure' FROM t
    WHERE market_price IS NULL OR shop_price IS NULL OR integral IS NULL OR sell_number IS NULL
  UNION ALL SELECT dt, 'null_flag' FROM t WHERE is_real IS NULL OR is_alone_sale IS NULL
    OR is_shipping IS NULL OR is_delete IS NULL OR is_best IS NULL OR is_new IS NULL
    OR is_hot IS NULL OR sell_top IS NULL OR is_promote IS NULL OR start_sale IS NULL
    OR is_wap IS NULL OR isshow IS NULL OR is_real_subscribe IS NULL
  UNION ALL SELECT dt, 'bad_flag' FROM t WHERE
       coalesce(is_real NOT IN (0, 1), false) OR coalesce(is_alone_sale NOT IN (0, 1), false)
    OR coalesce(is_shipping NOT IN (0, 1), false) OR coalesce(is_delete NOT IN (0, 1), false)
    OR coalesce(is_best NOT IN (0, 1), false) OR coalesce(is_new NOT IN (0, 1), false)
    OR coalesce(is_hot NOT IN (0, 1), false) OR coalesce(sell_top NOT IN (0, 1), false)
    OR coalesce(is_promote NOT IN (0, 1), false) OR coalesce(start_sale NOT IN (0, 1), false)
    OR coalesce(is_wap NOT IN (0, 1), false) OR coalesce(isshow NOT IN (0, 1), false)
    OR coalesce(is_real_subscribe NOT IN (0, 1), false)
  UNION ALL SELECT dt, 'exact_copy' FROM t WHERE copy_no > 1
  UNION ALL SELECT dt, 'superseded' FROM t WHERE goods_id IS NOT NULL AND latest > updated_at
)
SELECT dt, reason, count(*) AS rows FROM r GROUP BY dt, reason
