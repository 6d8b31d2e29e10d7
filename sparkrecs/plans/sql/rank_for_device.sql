-- Each device's top 10 recalled catalog videos by rating, then vid.
WITH c AS ({vid_catalog_current}),
cand AS (
  SELECT r.did, r.vid, max(r.rating) AS rating FROM vid_recall r
  WHERE r.rating IS NOT NULL AND r.vid IN (SELECT vid FROM c) GROUP BY r.did, r.vid
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY did ORDER BY rating DESC, vid) AS rn FROM cand
)
SELECT r.did, r.vid AS video_id, c.source, r.rating, CAST(r.rn AS BIGINT) AS rank
FROM ranked r JOIN c ON c.vid = r.vid WHERE r.rn <= 10
