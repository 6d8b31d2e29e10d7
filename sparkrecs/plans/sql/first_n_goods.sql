-- The newest day's 1,000 smallest goods ids.
SELECT goods_id, dt FROM ({goods_features}) ORDER BY goods_id LIMIT 1000
