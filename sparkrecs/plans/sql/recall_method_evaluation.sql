-- Predicted, test and hit pairs with precision and recall per recall method and overall.
WITH t AS ({held_out_plays}),
p AS (
  SELECT DISTINCT method, did, vid FROM (
    SELECT method, did, vid FROM vid_recall UNION ALL SELECT 'all', did, vid FROM vid_recall)
),
pred AS (SELECT method, count(*) AS predicted FROM p GROUP BY method),
test AS (
  SELECT d.method, count(*) AS test FROM (SELECT DISTINCT method, did FROM p) d
  JOIN t ON t.did = d.did GROUP BY d.method
),
hits AS (SELECT p.method, count(*) AS hits FROM p JOIN t ON t.did = p.did AND t.vid = p.vid GROUP BY p.method)
SELECT pred.method, pred.predicted, coalesce(test.test, 0) AS test, coalesce(hits.hits, 0) AS hits,
  coalesce(hits.hits, 0)::DOUBLE / pred.predicted AS precision,
  CASE WHEN coalesce(test.test, 0) = 0 THEN NULL ELSE coalesce(hits.hits, 0)::DOUBLE / test.test END AS recall
FROM pred LEFT JOIN test ON test.method = pred.method LEFT JOIN hits ON hits.method = pred.method
