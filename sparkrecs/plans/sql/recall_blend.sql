-- Each device's 10 best videos by the sum of its ratings, each as a share of its method's ratings.
WITH c AS ({vid_catalog_current}),
r AS (
  SELECT did, vid, method, max(rating) AS rating FROM vid_recall
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND vid IN (SELECT vid FROM c) GROUP BY ALL
),
s AS (SELECT *, cume_dist() OVER (PARTITION BY method ORDER BY rating) AS scaled FROM r),
b AS (SELECT did, vid, sum(scaled) AS rating FROM s GROUP BY did, vid),
t AS (SELECT *, row_number() OVER (PARTITION BY did ORDER BY round(rating, 9) DESC, vid) AS rank FROM b)
SELECT t.did, t.vid AS video_id, c.source, t.rating, t.rank FROM t JOIN c USING (vid) WHERE t.rank <= 10
