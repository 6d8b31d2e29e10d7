-- Each video's 3 most similar eligible videos with source and VIP flag.
WITH v AS (SELECT vid, embedding AS e FROM ({embeddings_latest})),
el AS ({eligible_items}),
p AS (
  SELECT a.vid AS iid, b.vid AS iid_recommend,
    list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
  FROM v a, v b WHERE a.vid <> b.vid AND b.vid IN (SELECT vid FROM el)
),
r AS (SELECT *, row_number() OVER (PARTITION BY iid ORDER BY round(similarity, 12) DESC, iid_recommend) AS rn FROM p)
SELECT r.iid, el.source, r.iid_recommend, r.similarity, CAST(el.vip AS BIGINT) AS is_vip, CAST(r.rn AS BIGINT) AS rank
FROM r JOIN el ON el.vid = r.iid_recommend WHERE r.rn <= 3
