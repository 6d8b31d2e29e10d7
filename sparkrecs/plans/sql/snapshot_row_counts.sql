-- Rows per snapshot day, copies and null ids included.
SELECT dt, count(*) AS rows FROM goods_snapshot GROUP BY dt
