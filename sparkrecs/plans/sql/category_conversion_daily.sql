-- Users who viewed, carted and bought per day and category, the share of viewers who bought, and revenue.
WITH e AS ({events_ingest}),
s AS (
  SELECT goods_id, dt, category_id FROM goods_snapshot WHERE goods_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY goods_id, dt ORDER BY updated_at DESC, category_id DESC) = 1
),
c AS (
  SELECT e.event_id, coalesce(arg_max(s.category_id, s.dt) FILTER (WHERE s.dt <= e.dt), arg_min(s.category_id, s.dt)) AS category_id
  FROM e LEFT JOIN s ON s.goods_id = e.goods_id GROUP BY e.event_id
),
t AS (SELECT e.*, c.category_id FROM e JOIN c USING (event_id)),
buyers AS (SELECT DISTINCT dt, category_id, user_id FROM t WHERE action = 'buy'),
n AS (
  SELECT t.dt, t.category_id,
    count(DISTINCT t.user_id) FILTER (WHERE action = 'view') AS view_users,
    count(DISTINCT t.user_id) FILTER (WHERE action = 'cart') AS cart_users,
    count(DISTINCT t.user_id) FILTER (WHERE action = 'buy') AS buy_users,
    count(DISTINCT b.user_id) FILTER (WHERE action = 'view') AS converted_users,
    coalesce(sum(qty * price) FILTER (WHERE action = 'buy'), 0) AS revenue
  FROM t LEFT JOIN buyers b
    ON b.dt = t.dt AND b.category_id IS NOT DISTINCT FROM t.category_id AND b.user_id = t.user_id
  GROUP BY t.dt, t.category_id
)
SELECT dt, category_id, view_users, cart_users, buy_users, converted_users,
  CASE WHEN view_users > 0 THEN converted_users / view_users END AS conversion,
  CAST(revenue AS DECIMAL(38, 2)) AS revenue
FROM n
