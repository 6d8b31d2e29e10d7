-- Episode rows per defect.
WITH kept AS (
  SELECT episode_id FROM (
    SELECT *, row_number() OVER (PARTITION BY vid, episode ORDER BY published_at DESC, episode_id DESC) AS rn
    FROM vid_episodes WHERE episode > 0
  ) WHERE rn = 1
),
r AS (
  SELECT 'null_dur' AS reason FROM vid_episodes WHERE dur IS NULL
  UNION ALL SELECT 'negative_dur' FROM vid_episodes WHERE dur <= 0
  UNION ALL SELECT 'bad_episode' FROM vid_episodes WHERE episode IS NULL OR episode <= 0
  UNION ALL SELECT 'reupload' FROM vid_episodes WHERE episode > 0 AND episode_id NOT IN (SELECT episode_id FROM kept)
  UNION ALL SELECT 'unknown_vid' FROM vid_episodes WHERE vid NOT IN (SELECT vid FROM vid_catalog WHERE vid IS NOT NULL)
)
SELECT reason, count(*) AS rows FROM r GROUP BY reason
