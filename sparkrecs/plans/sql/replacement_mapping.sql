-- Latest target per replaced video (ties: smallest target), self mappings dropped.
SELECT vid_from, vid_to FROM (
  SELECT vid_from, min(vid_to) AS vid_to FROM (
    SELECT *, max(created_at) OVER (PARTITION BY vid_from) AS mc FROM vid_replacements
  ) WHERE created_at = mc GROUP BY vid_from
) WHERE vid_from <> vid_to
