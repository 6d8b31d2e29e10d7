-- The latest version of every video; ties take the largest value per column.
WITH latest AS (
  SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY vid) AS mu FROM vid_catalog)
  WHERE updated_at = mu
)
SELECT vid, max(title) AS title, max(source) AS source, max(category) AS category,
  max(vip) AS vip, max(area) AS area, max(play_count) AS play_count, max(score) AS score,
  max(hot) AS hot, max(updated_at) AS updated_at
FROM latest GROUP BY vid
