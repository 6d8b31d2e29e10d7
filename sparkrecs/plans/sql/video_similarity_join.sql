-- Ordered pairs of distinct videos whose cosine (rounded to 12 decimals) reaches 0.9.
WITH v AS (SELECT vid, embedding AS e FROM ({embeddings_latest})),
p AS (
  SELECT a.vid, b.vid AS other_vid,
    list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
  FROM v a, v b WHERE a.vid <> b.vid
)
SELECT * FROM p WHERE round(similarity, 12) >= 0.9
