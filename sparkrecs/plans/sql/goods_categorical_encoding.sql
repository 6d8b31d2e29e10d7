-- Frequency indexes of the newest day's categorical columns.
WITH day AS (
  SELECT max(dt) AS d FROM goods_snapshot WHERE regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
rows AS (
  SELECT g.* FROM goods_snapshot g, day WHERE g.dt = day.d AND g.goods_id IS NOT NULL
),
latest AS (
  SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY goods_id) AS mu FROM rows)
  WHERE updated_at = mu
),
one AS (
  SELECT goods_id, max(category_id) AS category, max(store_id) AS store,
    lower(trim(max(goods_classify), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS classify
  FROM latest GROUP BY goods_id
),
c AS (
  SELECT category AS v, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS i
  FROM one WHERE category IS NOT NULL GROUP BY category
),
s AS (
  SELECT store AS v, row_number() OVER (ORDER BY count(*) DESC, store) - 1 AS i
  FROM one WHERE store IS NOT NULL GROUP BY store
),
k AS (
  SELECT classify AS v, row_number() OVER (ORDER BY count(*) DESC, classify) - 1 AS i
  FROM one WHERE classify IS NOT NULL GROUP BY classify
)
SELECT one.goods_id,
  CAST(coalesce(c.i, (SELECT count(*) FROM c)) AS INTEGER) AS category_index,
  CAST(coalesce(s.i, (SELECT count(*) FROM s)) AS INTEGER) AS store_index,
  CAST(coalesce(k.i, (SELECT count(*) FROM k)) AS INTEGER) AS classify_index
FROM one
LEFT JOIN c ON c.v = one.category
LEFT JOIN s ON s.v = one.store
LEFT JOIN k ON k.v = one.classify
