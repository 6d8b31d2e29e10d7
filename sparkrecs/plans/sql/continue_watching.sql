-- Where each device goes on in every eligible video it has begun.
WITH ok AS ({eligible_items}),
plays AS ({plays_ingest}),
kept AS (
  SELECT vid, episode, dur, lead(episode) OVER (PARTITION BY vid ORDER BY episode) AS following FROM (
    SELECT *, row_number() OVER (PARTITION BY vid, episode ORDER BY published_at DESC, episode_id DESC) AS rn
    FROM vid_episodes WHERE episode > 0
  ) WHERE rn = 1
),
latest AS (
  SELECT p.did, p.vid, p.episode, p.watch_seconds, p.ts, k.following,
    coalesce(k.dur > 0 AND 10 * p.watch_seconds >= 9 * k.dur, false) AS finished,
    row_number() OVER (PARTITION BY p.did, p.vid ORDER BY p.ts DESC, p.play_id DESC) AS rn
  FROM plays p JOIN kept k ON k.vid = p.vid AND k.episode = p.episode WHERE p.vid IN (SELECT vid FROM ok)
)
SELECT did, row_number() OVER (PARTITION BY did ORDER BY ts DESC, vid) AS rank, vid,
  CASE WHEN finished THEN following ELSE episode END AS episode,
  CASE WHEN finished THEN 0 ELSE watch_seconds END AS position, ts AS last_played
FROM latest WHERE rn = 1 AND (NOT finished OR following IS NOT NULL)
