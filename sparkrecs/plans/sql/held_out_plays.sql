-- Device-video pairs played after the recall lists were generated.
SELECT DISTINCT did, vid FROM vid_plays
WHERE did IS NOT NULL AND vid IS NOT NULL AND ts >= TIMESTAMP '2024-01-06 06:00:00'
