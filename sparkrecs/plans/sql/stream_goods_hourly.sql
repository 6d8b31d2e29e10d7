-- Events and distinct users per goods and hour, counting rows that arrived within an hour of the window end.
SELECT goods_id, date_trunc('hour', ts) AS window_start,
  count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM shop_events
WHERE goods_id IS NOT NULL AND ingested_at <= date_trunc('hour', ts) + INTERVAL 2 HOUR
GROUP BY 1, 2
