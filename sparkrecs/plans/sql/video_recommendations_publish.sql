-- Published device lists: resolved replacements, eligible videos, top 10 by rating.
WITH c AS ({vid_catalog_current}),
f AS (SELECT vid_from, vid_final FROM ({resolve_replacements}) WHERE vid_final IS NOT NULL),
e AS ({eligible_items}),
moved AS (
  SELECT r.did, coalesce(f.vid_final, r.vid) AS vid, r.rating
  FROM vid_recall r LEFT JOIN f ON f.vid_from = r.vid WHERE r.rating IS NOT NULL
),
cand AS (
  SELECT did, vid, max(rating) AS rating FROM moved WHERE vid IN (SELECT vid FROM e) GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY did ORDER BY rating DESC, vid) AS rn FROM cand)
SELECT r.did, r.vid AS video_id, c.source, r.rating, CAST(r.rn AS BIGINT) AS rank
FROM ranked r JOIN c ON c.vid = r.vid WHERE r.rn <= 10
