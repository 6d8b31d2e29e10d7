-- Each video mapped to the most played video of the same trimmed, lower-cased title.
WITH c AS ({vid_catalog_current}),
k AS (SELECT vid, source, play_count, lower(trim(title, chr(32) || chr(9) || chr(10) || chr(13))) AS key FROM c),
best AS (
  SELECT key, vid AS vid_ori FROM (
    SELECT key, vid, row_number() OVER (PARTITION BY key ORDER BY play_count DESC NULLS LAST, vid) AS rn
    FROM k WHERE key IS NOT NULL
  ) WHERE rn = 1
)
SELECT k.vid, k.source, coalesce(b.vid_ori, k.vid) AS vid_ori FROM k LEFT JOIN best b ON b.key = k.key
