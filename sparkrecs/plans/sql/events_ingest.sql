-- Valid shop events, one per event id, action normalised, with the event day.
SELECT DISTINCT event_id, user_id, goods_id,
  lower(trim(action, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS action,
  qty, price, ts, strftime(ts, '%Y-%m-%d') AS dt
FROM shop_events
WHERE goods_id IS NOT NULL
  AND lower(trim(action, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('view', 'fav', 'cart', 'buy')
  AND ts >= TIMESTAMP '2023-12-25 00:00:00' AND ts < TIMESTAMP '2024-01-08 00:00:00'
