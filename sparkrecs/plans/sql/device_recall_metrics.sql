-- Overall precision, recall and F1 of device recall lists against later plays.
WITH s AS ({device_recall_sizes}),
t AS (SELECT sum(video_intersect_size)::DOUBLE AS h, sum(set_predict_size)::DOUBLE AS p,
             sum(set_test_size)::DOUBLE AS t FROM s),
m AS (SELECT CASE WHEN p = 0 THEN NULL ELSE h / p END AS prec,
             CASE WHEN t = 0 THEN NULL ELSE h / t END AS rec FROM t)
SELECT 'precision' AS methods, prec AS metrics FROM m
UNION ALL SELECT 'recall', rec FROM m
UNION ALL SELECT 'f1', CASE WHEN prec + rec = 0 THEN NULL ELSE 2 * prec * rec / (prec + rec) END FROM m
