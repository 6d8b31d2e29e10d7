-- Catalog fields plus episode and duration statistics per video.
WITH c AS ({vid_catalog_current}),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vid, episode ORDER BY published_at DESC, episode_id DESC) AS rn
    FROM vid_episodes WHERE episode > 0
  ) WHERE rn = 1
),
s AS (
  SELECT vid, CAST(min(episode) AS BIGINT) AS min_episode, CAST(max(episode) AS BIGINT) AS max_episode,
    CAST(count(*) AS BIGINT) AS nums_episode,
    min(CASE WHEN dur > 0 THEN dur END) AS min_dur, max(CASE WHEN dur > 0 THEN dur END) AS max_dur,
    avg(CASE WHEN dur > 0 THEN dur END) AS avg_dur, CAST(sum(CASE WHEN dur > 0 THEN dur END) AS BIGINT) AS sum_dur
  FROM kept GROUP BY vid
)
SELECT c.vid, c.title, c.source, c.vip, c.area, c.play_count, c.score, c.hot,
  s.min_episode, s.max_episode, s.nums_episode, s.min_dur, s.max_dur, s.avg_dur, s.sum_dur
FROM c LEFT JOIN s ON s.vid = c.vid
