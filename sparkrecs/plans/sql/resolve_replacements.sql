-- Replacement chains followed to an unmapped video; walks that revisit a video are cycles.
WITH RECURSIVE m AS ({replacement_mapping}),
walk(start, cur, hops, seen, looped) AS (
  SELECT vid_from, vid_to, 1, [vid_from, vid_to], vid_from = vid_to FROM m
  UNION ALL
  SELECT w.start, m.vid_to, w.hops + 1, list_append(w.seen, m.vid_to), list_contains(w.seen, m.vid_to)
  FROM walk w JOIN m ON m.vid_from = w.cur
  WHERE NOT w.looped
),
ends AS (
  SELECT start, cur, hops, looped,
    EXISTS (SELECT 1 FROM m WHERE m.vid_from = walk.cur) AS mapped
  FROM walk
)
SELECT m.vid_from,
  max(CASE WHEN NOT e.looped AND NOT e.mapped THEN e.cur END) AS vid_final,
  CAST(max(CASE WHEN NOT e.looped AND NOT e.mapped THEN e.hops END) AS INTEGER) AS hops,
  bool_or(e.looped) AS in_cycle
FROM m JOIN ends e ON e.start = m.vid_from GROUP BY m.vid_from
