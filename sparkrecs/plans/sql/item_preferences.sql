-- Distinct events per (user, goods), as double.
SELECT user_id, goods_id, CAST(count(DISTINCT event_id) AS DOUBLE) AS pref
FROM shop_events WHERE user_id IS NOT NULL AND goods_id IS NOT NULL
GROUP BY user_id, goods_id
