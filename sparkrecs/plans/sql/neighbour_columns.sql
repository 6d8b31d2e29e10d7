-- The newest day's neighbour lists spread into three bigint columns.
SELECT id,
  TRY_CAST(string_split(other_ids, ',')[1] AS BIGINT) AS col0,
  TRY_CAST(string_split(other_ids, ',')[2] AS BIGINT) AS col1,
  TRY_CAST(string_split(other_ids, ',')[3] AS BIGINT) AS col2
FROM ({similar_goods})
