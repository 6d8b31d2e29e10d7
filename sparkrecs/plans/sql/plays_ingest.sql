-- Valid plays, one per play id, with the play day.
SELECT DISTINCT play_id, did, vid, episode, watch_seconds, ts, strftime(ts, '%Y-%m-%d') AS dt
FROM vid_plays
WHERE did IS NOT NULL AND vid IS NOT NULL AND watch_seconds >= 0
  AND ts >= TIMESTAMP '2023-12-25 00:00:00' AND ts < TIMESTAMP '2024-01-08 00:00:00'
