-- Device lists after mapping each video to its title's canonical video.
WITH c AS ({vid_catalog_current}),
t AS ({match_titles}),
cand AS (
  SELECT r.did, r.vid, max(r.rating) AS rating FROM vid_recall r
  WHERE r.rating IS NOT NULL AND r.vid IN (SELECT vid FROM c) GROUP BY r.did, r.vid
),
moved AS (
  SELECT cand.did, t.vid_ori AS vid, max(cand.rating) AS rating
  FROM cand JOIN t ON t.vid = cand.vid GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY did ORDER BY rating DESC, vid) AS rn FROM moved)
SELECT did, vid AS video_id, rating, CAST(rn AS BIGINT) AS rank FROM ranked WHERE rn <= 10
