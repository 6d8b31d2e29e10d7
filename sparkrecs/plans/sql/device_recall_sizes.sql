-- Per device: later-played videos, recalled videos and their overlap.
WITH t AS ({held_out_plays}),
p AS (SELECT DISTINCT did, vid FROM vid_recall),
j AS (
  SELECT coalesce(p.did, t.did) AS did, p.vid AS pv, t.vid AS tv
  FROM p FULL OUTER JOIN t ON p.did = t.did AND p.vid = t.vid
)
SELECT did, CAST(count(tv) AS INTEGER) AS set_test_size, CAST(count(pv) AS INTEGER) AS set_predict_size,
  CAST(count(CASE WHEN pv IS NOT NULL AND tv IS NOT NULL THEN 1 END) AS INTEGER) AS video_intersect_size
FROM j GROUP BY did
