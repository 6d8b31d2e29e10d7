-- Catalog videos whose latest list entry is not a deny (deny wins ties).
WITH c AS ({vid_catalog_current}),
e AS (
  SELECT vid, list_name FROM (
    SELECT vid, list_name, row_number() OVER (PARTITION BY vid ORDER BY added_at DESC,
      CASE WHEN list_name = 'deny' THEN 0 ELSE 1 END) AS rn
    FROM vid_lists WHERE list_name IN ('allow', 'deny')
  ) WHERE rn = 1
)
SELECT c.vid, c.source, c.vip FROM c LEFT JOIN e ON e.vid = c.vid
WHERE e.list_name IS NULL OR e.list_name <> 'deny'
