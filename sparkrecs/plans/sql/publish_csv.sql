-- The published CSV table: the newest day's lists as text fields.
SELECT CAST(id AS VARCHAR) AS _c0, other_ids AS _c1 FROM ({similar_goods})
