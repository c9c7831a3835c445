"""What the jobs about shoppers return, as DuckDB SQL over views named after the landed tables."""

from __future__ import annotations

from cartflow.plans.batch_sql import VALID_EVENTS

MERGED = VALID_EVENTS + """
, m AS (
  SELECT event_time, event_type, product_id, category_code, price_num AS price, user_id, user_session FROM v
  UNION ALL
  SELECT CAST(event_time AS TIMESTAMP), event_type, product_id, category_code, try_cast(trim(price) AS DOUBLE), user_id, user_session
  FROM checked_events
)
"""

MONTHLY_SALES_REPORT = MERGED + """
, s AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, category_code, count(*) AS purchases,
    count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0.0) AS revenue
  FROM m WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT s.month, s.category_code, s.purchases, s.buyers, s.revenue,
  CASE WHEN sum(s.revenue) OVER (PARTITION BY s.month) > 0
    THEN s.revenue / sum(s.revenue) OVER (PARTITION BY s.month) * 100 ELSE 0.0 END AS revenue_share,
  p.revenue AS previous_revenue
FROM s LEFT JOIN s p ON p.month = s.month - INTERVAL 1 MONTH AND p.category_code IS NOT DISTINCT FROM s.category_code
"""

CUSTOMER_VALUE_SEGMENTS = MERGED + """
, b AS (
  SELECT user_id, max(event_time) AS last_purchase_at, count(*) AS purchases,
    round(coalesce(sum(price), 0.0), 2) AS revenue
  FROM m WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT *,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY last_purchase_at) - 1) / count(*) OVER ()) AS INTEGER) AS recency_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY purchases) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER) AS revenue_score
FROM b
"""

ABANDONED_CARTS = MERGED + """
, l AS (
  SELECT user_id, product_id, max(event_time) AS bought_at FROM m WHERE event_type = 'purchase' GROUP BY ALL
),
c AS (
  SELECT m.*, max(event_time) OVER (PARTITION BY user_id, product_id) AS last_cart_at
  FROM m LEFT JOIN l USING (user_id, product_id)
  WHERE event_type = 'cart' AND (bought_at IS NULL OR event_time > bought_at)
)
SELECT user_id, product_id, count(*) AS carts, last_cart_at, max(price) FILTER (WHERE event_time = last_cart_at) AS price
FROM c GROUP BY user_id, product_id, last_cart_at
"""

PURCHASE_JOURNEYS = MERGED + """
, p AS (SELECT row_number() OVER () AS id, * FROM m WHERE event_type = 'purchase'),
d AS (SELECT DISTINCT user_id, product_id, event_time FROM p),
q AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id, product_id ORDER BY event_time) AS previous FROM d),
w AS (
  SELECT q.user_id, q.product_id, q.event_time AS purchased_at, x.event_time AS seen_at, x.price,
    min(x.event_time) OVER (PARTITION BY q.user_id, q.product_id, q.event_time) AS first_viewed_at
  FROM q JOIN m x ON x.user_id = q.user_id AND x.product_id = q.product_id AND x.event_type = 'view'
    AND x.event_time <= q.event_time AND (q.previous IS NULL OR x.event_time > q.previous)
),
j AS (
  SELECT user_id, product_id, purchased_at, count(*) AS views, first_viewed_at,
    max(price) FILTER (WHERE seen_at = first_viewed_at) AS first_price
  FROM w GROUP BY user_id, product_id, purchased_at, first_viewed_at
)
SELECT p.user_id, p.product_id, p.event_time AS purchased_at, p.price AS paid_price, coalesce(views, 0) AS views,
  first_viewed_at, first_price, p.price - first_price AS price_change
FROM p LEFT JOIN j ON j.user_id = p.user_id AND j.product_id = p.product_id AND j.purchased_at = p.event_time
"""

ALSO_VIEWED_PRODUCTS = MERGED + """
, s AS (
  SELECT DISTINCT user_id, user_session, product_id FROM m WHERE event_type = 'view' AND user_session IS NOT NULL
),
n AS (
  SELECT a.product_id, b.product_id AS also_viewed, count(DISTINCT a.user_id) AS shared_users
  FROM s a JOIN s b ON a.user_id = b.user_id AND a.user_session = b.user_session AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, also_viewed, shared_users
FROM n WINDOW w AS (PARTITION BY product_id ORDER BY shared_users DESC, also_viewed) QUALIFY rank <= 10
"""
