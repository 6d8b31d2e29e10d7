-- The newest day's 8,300 largest goods ids.
SELECT goods_id, dt FROM ({goods_features}) ORDER BY goods_id DESC LIMIT 8300
