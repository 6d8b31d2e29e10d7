-- Purchases and revenue per day and the entry point that last led the buyer to the goods.
WITH valid AS ({events_ingest}),
urls AS (SELECT event_id, any_value(referrer) AS referrer FROM shop_events GROUP BY event_id),
queries AS (
  SELECT event_id, string_split(split_part(referrer, '#', 1), '?') AS parts FROM urls
),
named AS (
  SELECT event_id, list_filter(string_split(array_to_string(parts[2:], '?'), '&'), lambda p: p = 'from' OR starts_with(p, 'from='))[1] AS p
  FROM queries
),
e AS (SELECT v.*, nullif(substr(n.p, 6), '') AS entry FROM valid v JOIN named n ON n.event_id = v.event_id),
credited AS (
  SELECT b.event_id, b.dt, b.user_id, b.qty, b.price, arg_max(a.entry, (a.ts, a.event_id)) AS entry_point
  FROM e b LEFT JOIN e a ON a.entry IS NOT NULL AND a.goods_id = b.goods_id AND a.ts <= b.ts
    AND (a.user_id = b.user_id OR a.event_id = b.event_id)
  WHERE b.action = 'buy' GROUP BY ALL
)
SELECT dt, entry_point, count(*) AS buys, count(DISTINCT user_id) AS buyers,
  CAST(coalesce(sum(qty * price), 0) AS DECIMAL(38, 2)) AS revenue
FROM credited GROUP BY dt, entry_point
