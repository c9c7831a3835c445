"""The batch jobs' results stated as DuckDB SQL, used to check the Spark jobs.

Each constant computes what the job of the same name returns, over views
named after the landed tables (shop_events, checked_events). The shared
``VALID_EVENTS`` clause restates the validation rules independently of the
Spark code: zoned text parsed per zone (UTC and GMT as is, PST as UTC-8),
lower-cased allowed types, present product and user, and a price that is
null or a finite number >= 0 after trimming spaces.
"""

from __future__ import annotations

# Text of a plain decimal number with optional sign and exponent.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

PARSED_EVENTS = f"""
parsed AS (
  SELECT
    *,
    CASE
      WHEN regexp_full_match(event_time, '{_STAMP} (UTC|GMT)')
        THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(event_time, '{_STAMP} PST')
        THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR
    END AS ts,
    CASE WHEN regexp_full_match(trim(price), '{_NUMBER}') THEN try_cast(trim(price) AS DOUBLE) END AS price_num
  FROM shop_events
),
screened AS (
  SELECT
    *,
    CASE
      WHEN ts IS NULL THEN 'bad_event_time'
      WHEN event_type IS NULL THEN 'missing_event_type'
      WHEN product_id IS NULL THEN 'missing_product_id'
      WHEN user_id IS NULL THEN 'missing_user_id'
      WHEN lower(event_type) NOT IN ('view', 'cart', 'purchase') THEN 'bad_event_type'
      WHEN price IS NOT NULL AND NOT (price_num IS NOT NULL AND isfinite(price_num) AND price_num >= 0)
        THEN 'bad_price'
    END AS reason
  FROM parsed
)"""

VALID_EVENTS = f"""WITH {PARSED_EVENTS.strip()},
v AS (
  SELECT
    ts AS event_time, lower(event_type) AS event_type, product_id, category_id, category_code,
    brand, price, user_id, user_session, price_num,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
    CAST(hour(ts) AS INTEGER) AS hour_of_day,
    dayofweek(ts) IN (0, 6) AS is_weekend
  FROM screened
  WHERE reason IS NULL
),
f AS (
  SELECT
    user_id, product_id, CAST(event_type = 'purchase' AS INTEGER) AS label,
    is_weekend, CAST(is_weekend AS INTEGER) AS is_weekend_int, day_of_week, hour_of_day,
    CAST(hour_of_day BETWEEN 6 AND 11 AS INTEGER) AS is_morning,
    CAST(hour_of_day BETWEEN 16 AND 21 AS INTEGER) AS is_evening,
    price_num AS price, ln(1 + coalesce(price_num, 0.0)) AS log_price
  FROM v
)
"""

_FUNNEL = """
  CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS num_views,
  CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS num_carts,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS num_purchases"""

_RATES = """
  CASE WHEN num_views > 0 THEN num_carts * 100.0 / num_views ELSE 0.0 END AS view_to_cart_rate,
  CASE WHEN num_carts > 0 THEN num_purchases * 100.0 / num_carts ELSE 0.0 END AS cart_to_purchase_rate,
  CASE WHEN num_views > 0 THEN num_purchases * 100.0 / num_views ELSE 0.0 END AS view_to_purchase_rate"""

INGEST_RAW_EVENTS = VALID_EVENTS + """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session FROM v
"""

QUARANTINE_INVALID_EVENTS = f"""WITH {PARSED_EVENTS.strip()}
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session, reason
FROM screened WHERE reason IS NOT NULL
"""

VALIDATION_REJECTS_BY_REASON = f"""WITH {PARSED_EVENTS.strip()}
SELECT coalesce(reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS rows FROM screened GROUP BY 1
"""

PARSE_EVENT_TIMES = f"""WITH {PARSED_EVENTS.strip()}
SELECT event_time AS event_time_text, ts AS event_time FROM parsed
"""

EVENT_TYPE_VALUES = """
SELECT event_type, CAST(count(*) AS BIGINT) AS rows, lower(event_type) AS normalized,
  coalesce(lower(event_type) IN ('view', 'cart', 'purchase'), false) AS accepted
FROM shop_events GROUP BY event_type
"""

BUILD_CLEANED_EVENTS = VALID_EVENTS + """
SELECT event_time, event_type, product_id, price_num AS price, user_id, day_of_week, is_weekend FROM v
"""

BUILD_CLEANED_EVENTS_DAYPART = VALID_EVENTS + """
SELECT event_time, event_type, product_id, price_num AS price, user_id, day_of_week, hour_of_day, is_weekend,
  CAST(hour_of_day BETWEEN 6 AND 11 AS INTEGER) AS is_morning,
  CAST(hour_of_day BETWEEN 16 AND 21 AS INTEGER) AS is_evening
FROM v
"""

BUILD_ML_TABLE = VALID_EVENTS + """
SELECT user_id, product_id, label, is_weekend, is_weekend_int, day_of_week, hour_of_day, price, log_price FROM f
"""

BUILD_ML_TABLE_DAYPART = VALID_EVENTS + """
SELECT user_id, product_id, label, is_weekend, is_weekend_int, day_of_week, hour_of_day, is_morning, is_evening,
  price, log_price FROM f
"""

REFRESH_ALL_LAYERS = VALID_EVENTS + """
SELECT layer, n AS rows FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM v),
  (VALUES ('valid_events'), ('cleaned_basic'), ('cleaned_daypart'), ('features_basic'), ('features_daypart')) t(layer)
"""

MERGE_MONTHLY_EVENTS = VALID_EVENTS + """
SELECT event_time, product_id, category_id, category_code, brand, price, user_id, user_session, event_type
FROM v
UNION ALL
SELECT CAST(event_time AS TIMESTAMP), product_id, category_id, category_code, brand, price, user_id, user_session,
  event_type
FROM checked_events
"""

COUNT_VALID_EVENTS = VALID_EVENTS + "SELECT CAST(count(*) AS BIGINT) AS events FROM v\n"

EVENTS_BY_TYPE = VALID_EVENTS + "SELECT event_type, CAST(count(*) AS BIGINT) AS count FROM v GROUP BY 1\n"

EVENTS_BY_WEEKEND = VALID_EVENTS + "SELECT is_weekend, CAST(count(*) AS BIGINT) AS count FROM v GROUP BY 1\n"

EVENTS_BY_DAY_OF_WEEK = VALID_EVENTS + (
    "SELECT day_of_week, CAST(count(*) AS BIGINT) AS count FROM v GROUP BY 1 ORDER BY 1\n"
)

EVENT_TYPE_SHARE = VALID_EVENTS + """
SELECT event_type, count, count * 100.0 / sum(count) OVER () AS percentage
FROM (SELECT event_type, CAST(count(*) AS BIGINT) AS count FROM v GROUP BY 1)
ORDER BY count DESC, event_type
"""

DAY_TYPE_SHARE = VALID_EVENTS + """
SELECT day_type, count, count * 100.0 / sum(count) OVER () AS percentage
FROM (
  SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, CAST(count(*) AS BIGINT) AS count
  FROM v GROUP BY 1
)
ORDER BY count DESC, day_type
"""

FUNNEL_COUNTS = VALID_EVENTS + f"SELECT {_FUNNEL} FROM v\n"

FUNNEL_RATES = VALID_EVENTS + f"SELECT *, {_RATES} FROM (SELECT {_FUNNEL} FROM v)\n"

FUNNEL_BY_DAY_OF_WEEK = VALID_EVENTS + f"SELECT *, {_RATES} FROM (SELECT day_of_week, {_FUNNEL} FROM v GROUP BY 1)\n"

FUNNEL_BY_HOUR = VALID_EVENTS + f"SELECT *, {_RATES} FROM (SELECT hour_of_day, {_FUNNEL} FROM v GROUP BY 1)\n"

FUNNEL_BY_DAY_TYPE = VALID_EVENTS + f"""SELECT *, {_RATES} FROM (
  SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type, {_FUNNEL} FROM v GROUP BY 1)
"""

DAILY_FUNNEL = VALID_EVENTS + f"""SELECT *, {_RATES} FROM (
  SELECT CAST(event_time AS DATE) AS event_date, {_FUNNEL} FROM v GROUP BY 1)
"""

HOURLY_EVENT_COUNTS = VALID_EVENTS + """
SELECT date_trunc('hour', event_time) AS hour_start, event_type, CAST(count(*) AS BIGINT) AS events
FROM v GROUP BY 1, 2
"""

PRODUCT_FUNNEL = VALID_EVENTS + f"""
SELECT product_id, num_views, num_carts, num_purchases,
  CASE WHEN num_views > 0 THEN num_purchases * 100.0 / num_views ELSE 0.0 END AS view_to_purchase_rate
FROM (SELECT product_id, {_FUNNEL} FROM v GROUP BY 1)
"""

INSPECT_CLEANED_EVENTS = VALID_EVENTS + """
SELECT 'total' AS section, 'all' AS value, CAST(count(*) AS BIGINT) AS count FROM v
UNION ALL SELECT 'event_type', event_type, CAST(count(*) AS BIGINT) FROM v GROUP BY 2
UNION ALL SELECT 'is_weekend', CAST(is_weekend AS VARCHAR), CAST(count(*) AS BIGINT) FROM v GROUP BY 2
UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), CAST(count(*) AS BIGINT) FROM v GROUP BY 2
"""

_USER_PROFILE = """
  SELECT user_id,
    CAST(count(*) AS BIGINT) AS total_events,
    CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS num_views,
    CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS num_carts,
    CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS num_purchases,
    avg(price_num) AS avg_price,
    max(price_num) AS max_price,
    avg(CAST(is_weekend AS DOUBLE)) AS weekend_ratio,
    avg(CAST(event_type = 'purchase' AS DOUBLE)) AS purchase_rate
  FROM v GROUP BY user_id"""

USER_ACTIVITY = VALID_EVENTS + f"""
SELECT user_id, total_events, num_views, num_carts, num_purchases, avg_price, max_price FROM ({_USER_PROFILE})
"""

USER_BEHAVIOR = VALID_EVENTS + f"""
SELECT user_id, total_events, weekend_ratio, purchase_rate, avg_price FROM ({_USER_PROFILE})
"""

USER_PROFILE = VALID_EVENTS + f"""
SELECT user_id, total_events, num_views, num_carts, num_purchases, avg_price, max_price, weekend_ratio,
  purchase_rate FROM ({_USER_PROFILE})
"""


def _summary_stat(name: str, fn: str) -> str:
    cols = ", ".join(
        f"CAST({fn.format(c=c)} AS DOUBLE) AS {c}"
        for c in ("total_events", "weekend_ratio", "purchase_rate", "avg_price")
    )
    return f"SELECT '{name}' AS statistic, {cols} FROM u"


USER_BEHAVIOR_SUMMARY_EXACT = (
    VALID_EVENTS
    + f", u AS ({_USER_PROFILE})\n"
    + "\nUNION ALL\n".join(
        [
            _summary_stat("count", "count({c})"),
            _summary_stat("mean", "avg({c})"),
            _summary_stat("stddev", "stddev_samp({c})"),
            _summary_stat("min", "min({c})"),
            _summary_stat("25%", "quantile_disc({c}, 0.25)"),
            _summary_stat("50%", "quantile_disc({c}, 0.5)"),
            _summary_stat("75%", "quantile_disc({c}, 0.75)"),
            _summary_stat("max", "max({c})"),
        ]
    )
    + "\n"
)

LABEL_BALANCE = VALID_EVENTS + "SELECT label, CAST(count(*) AS BIGINT) AS count FROM f GROUP BY 1\n"

WEEKEND_LABEL_COUNTS = VALID_EVENTS + (
    "SELECT is_weekend, label, CAST(count(*) AS BIGINT) AS count FROM f GROUP BY 1, 2\n"
)

HOUR_LABEL_COUNTS = VALID_EVENTS + (
    "SELECT hour_of_day, label, CAST(count(*) AS BIGINT) AS count FROM f GROUP BY 1, 2\n"
)

DAYPART_LABEL_COUNTS = VALID_EVENTS + (
    "SELECT is_morning, is_evening, label, CAST(count(*) AS BIGINT) AS count FROM f GROUP BY 1, 2, 3\n"
)

PURCHASE_RATE_BY_WEEKEND = VALID_EVENTS + (
    "SELECT is_weekend, avg(label) AS purchase_rate, CAST(count(*) AS BIGINT) AS events FROM f GROUP BY 1\n"
)

PURCHASE_RATE_BY_MORNING = VALID_EVENTS + (
    "SELECT is_morning, avg(label) AS purchase_rate, CAST(count(*) AS BIGINT) AS events FROM f GROUP BY 1\n"
)

PURCHASE_RATE_BY_EVENING = VALID_EVENTS + (
    "SELECT is_evening, avg(label) AS purchase_rate, CAST(count(*) AS BIGINT) AS events FROM f GROUP BY 1\n"
)

RULE_CONFUSION_MATRIX = VALID_EVENTS + """
SELECT label,
  CAST(count(*) FILTER (WHERE is_evening = 0) AS BIGINT) AS predicted_0,
  CAST(count(*) FILTER (WHERE is_evening = 1) AS BIGINT) AS predicted_1
FROM f GROUP BY 1
"""

FEATURE_RANGES = VALID_EVENTS + """
SELECT * FROM (
  SELECT 'is_weekend_int' AS feature, 0 AS position, CAST(min(is_weekend_int) AS DOUBLE) AS min_value,
    CAST(max(is_weekend_int) AS DOUBLE) AS max_value FROM f
  UNION ALL SELECT 'day_of_week', 1, min(day_of_week), max(day_of_week) FROM f
  UNION ALL SELECT 'hour_of_day', 2, min(hour_of_day), max(hour_of_day) FROM f
  UNION ALL SELECT 'price', 3, min(coalesce(price, 0.0)), max(coalesce(price, 0.0)) FROM f
  UNION ALL SELECT 'log_price', 4, min(log_price), max(log_price) FROM f
)
"""

PRICE_SCORE_AUC = VALID_EVENTS + """
, s AS (
  SELECT coalesce(price, 0.0) AS score, count(*) FILTER (WHERE label = 1) AS pos,
    count(*) FILTER (WHERE label = 0) AS neg
  FROM f GROUP BY 1
),
c AS (
  SELECT score, pos, neg,
    coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
  THEN CAST(sum(pos * (neg_below + neg / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c
"""

CATEGORY_FUNNEL = VALID_EVENTS + f"SELECT *, {_RATES} FROM (SELECT category_code, {_FUNNEL} FROM v GROUP BY 1)\n"

SESSION_SUMMARY = VALID_EVENTS + f"""
SELECT user_session, max(user_id) AS user_id, CAST(count(*) AS BIGINT) AS events, {_FUNNEL},
  min(event_time) AS first_event, max(event_time) AS last_event,
  CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
  count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM v WHERE user_session IS NOT NULL GROUP BY user_session
"""

BRAND_SHARE = VALID_EVENTS + f"""
SELECT brand, num_views + num_carts + num_purchases AS events, num_views, num_carts, num_purchases,
  CASE WHEN num_views > 0 THEN num_purchases * 100.0 / num_views ELSE 0.0 END AS view_to_purchase_rate,
  CASE WHEN sum(num_purchases) OVER () > 0 THEN num_purchases * 100.0 / sum(num_purchases) OVER () ELSE 0.0 END
    AS purchase_share
FROM (SELECT brand, {_FUNNEL} FROM v GROUP BY 1)
"""

RETURNING_USERS = VALID_EVENTS + """
, a AS (SELECT DISTINCT user_id FROM checked_events WHERE user_id IS NOT NULL),
b AS (SELECT DISTINCT user_id FROM v WHERE user_id IS NOT NULL)
SELECT
  CAST((SELECT count(*) FROM a) AS BIGINT) AS earlier_users,
  CAST((SELECT count(*) FROM b) AS BIGINT) AS later_users,
  CAST((SELECT count(*) FROM a JOIN b USING (user_id)) AS BIGINT) AS returning_users,
  CASE WHEN (SELECT count(*) FROM a) > 0
    THEN (SELECT count(*) FROM a JOIN b USING (user_id)) * 100.0 / (SELECT count(*) FROM a) ELSE 0.0 END
    AS returning_rate
"""

REPEAT_BUYERS = VALID_EVENTS + """
, a AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS earlier_purchases FROM checked_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
),
b AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS later_purchases FROM v
  WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, earlier_purchases, later_purchases FROM a JOIN b USING (user_id)
"""
