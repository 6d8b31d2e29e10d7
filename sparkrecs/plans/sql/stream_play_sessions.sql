-- Device viewing sessions split by gaps of more than 30 minutes.
WITH p AS (
  SELECT DISTINCT play_id, did, ts, watch_seconds FROM vid_plays WHERE did IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY did ORDER BY ts, play_id) > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM p
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY did ORDER BY ts, play_id) AS sid FROM g)
SELECT did, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays,
  CAST(coalesce(sum(CASE WHEN watch_seconds >= 0 THEN watch_seconds END), 0) AS BIGINT) AS watch_seconds
FROM s GROUP BY did, sid
