-- Rows per embedding day and status (first defect that applies, else ok).
-- NaN is found through its text form: DuckDB's isnan misses NaN read from float columns.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY vid, category, emb_0, emb_1, emb_2, emb_3, emb_4, emb_5, emb_6, emb_7, emb_8, emb_9, emb_10, emb_11, emb_12, emb_13, emb_14, emb_15, emb_16, emb_17, emb_18, emb_19, emb_20, emb_21, emb_22, emb_23, emb_24, emb_25, emb_26, emb_27, emb_28, emb_29, emb_30, emb_31, day) AS copy_no FROM vid_embeddings
),
s AS (
  SELECT day, CASE
    WHEN copy_no > 1 THEN 'repeated'
    WHEN emb_0 IS NULL OR emb_1 IS NULL OR emb_2 IS NULL OR emb_3 IS NULL OR emb_4 IS NULL OR emb_5 IS NULL OR emb_6 IS NULL OR emb_7 IS NULL OR emb_8 IS NULL OR emb_9 IS NULL OR emb_10 IS NULL OR emb_11 IS NULL OR emb_12 IS NULL OR emb_13 IS NULL OR emb_14 IS NULL OR emb_15 IS NULL OR emb_16 IS NULL OR emb_17 IS NULL OR emb_18 IS NULL OR emb_19 IS NULL OR emb_20 IS NULL OR emb_21 IS NULL OR emb_22 IS NULL OR emb_23 IS NULL OR emb_24 IS NULL OR emb_25 IS NULL OR emb_26 IS NULL OR emb_27 IS NULL OR emb_28 IS NULL OR emb_29 IS NULL OR emb_30 IS NULL OR emb_31 IS NULL THEN 'null_element'
    WHEN lower(CAST(emb_0 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_1 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_2 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_3 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_4 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_5 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_6 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_7 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_8 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_9 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_10 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_11 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_12 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_13 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_14 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_15 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_16 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_17 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_18 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_19 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_20 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_21 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_22 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_23 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_24 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_25 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_26 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_27 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_28 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_29 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_30 AS VARCHAR)) IN ('nan', '-nan') OR lower(CAST(emb_31 AS VARCHAR)) IN ('nan', '-nan') THEN 'nan_element'
    WHEN emb_0 = 0 AND emb_1 = 0 AND emb_2 = 0 AND emb_3 = 0 AND emb_4 = 0 AND emb_5 = 0 AND emb_6 = 0 AND emb_7 = 0 AND emb_8 = 0 AND emb_9 = 0 AND emb_10 = 0 AND emb_11 = 0 AND emb_12 = 0 AND emb_13 = 0 AND emb_14 = 0 AND emb_15 = 0 AND emb_16 = 0 AND emb_17 = 0 AND emb_18 = 0 AND emb_19 = 0 AND emb_20 = 0 AND emb_21 = 0 AND emb_22 = 0 AND emb_23 = 0 AND emb_24 = 0 AND emb_25 = 0 AND emb_26 = 0 AND emb_27 = 0 AND emb_28 = 0 AND emb_29 = 0 AND emb_30 = 0 AND emb_31 = 0 THEN 'zero_vector'
    WHEN vid NOT IN (SELECT vid FROM vid_catalog WHERE vid IS NOT NULL) THEN 'unknown_vid'
    ELSE 'ok' END AS status
  FROM t
)
SELECT day, status, count(*) AS rows FROM s GROUP BY day, status
