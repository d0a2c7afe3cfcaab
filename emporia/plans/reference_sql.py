"""DuckDB SQL stating what several jobs compute, used to test them.

Each constant is one query over the raw tables (``order_feed``,
``customer_feed`` ... registered as views). They restate the rules from
scratch in plain SQL, window by window, so a job and its SQL can only agree
when both follow the same rules. Decimal averages are computed exactly in
integer arithmetic, rounding half away from zero, because DuckDB divides
decimals in floating point.
"""

from __future__ import annotations

# A day, then perhaps a clock time with up to six decimals, then perhaps an offset.
TIMESTAMP_TEXT = ("([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)"
                  "(Z|[-+][0-9]{2}:?[0-9]{2})?)?")
PLAIN_NUMBER = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)"


def _latest(source: str, keys: str, order: list[str], where: str = "") -> str:
    order_sql = ", ".join(f"{c} DESC NULLS FIRST" for c in order)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {order_sql}) AS _rn FROM {source} {where}) WHERE _rn = 1")


def _parsed_time(col: str) -> str:
    pat = TIMESTAMP_TEXT
    return (f"CASE WHEN regexp_full_match({col}, '{pat}') THEN TRY_CAST("
            f"regexp_extract({col}, '{pat}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({col}, '{pat}', 3), ''), '00:00:00') AS TIMESTAMP) "
            f"END AS {col}")


def _number(src: str, dst: str, decimal_type: str, whole: bool) -> str:
    guarded = f"TRY_CAST(CASE WHEN regexp_full_match({src}, '{PLAIN_NUMBER}') THEN {src} END " \
              f"AS {decimal_type})"
    return f"TRY_CAST({guarded} AS BIGINT) AS {dst}" if whole else f"{guarded} AS {dst}"


def _exact_mean(money: str, scale: int, alias: str) -> str:
    shift = 10 ** (scale - 2)
    cents = f"sum(CAST(round({money} * 100) AS HUGEINT))"
    n = f"count({money})"
    units = f"(({cents} * {shift} * 2 + {n}) // (2 * {n}))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST({units} AS DECIMAL(30,0)) * "
            f"CAST({unit} AS DECIMAL({scale + 1},{scale})) END AS {alias}")


def _title_case(col: str) -> str:
    """Lower-case, then upper-case each character that starts a word: the first
    one, or one after whitespace, a separator or punctuation other than an
    apostrophe."""
    low = f"lower({col})"
    prev = f"substr({low}, i - 1, 1)"
    return (f"array_to_string(list_transform(generate_series(1, length({low})), lambda i: "
            f"CASE WHEN i = 1 OR (regexp_full_match({prev}, '[\\s\\x0B\\pP\\pZ]') "
            f"AND {prev} <> '''') THEN upper(substr({low}, i, 1)) "
            f"ELSE substr({low}, i, 1) END), '')")


_MILESTONES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]

# Staging views -------------------------------------------------------------

STAGED_CUSTOMERS = """SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
customer_city, customer_state, created_at, _stg_file_name, _stg_load_time FROM customer_feed"""

STAGED_ORDERS = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(_parsed_time(c) for c in _MILESTONES)
    + ", created_at, _stg_file_name, _stg_load_time FROM order_feed")

STAGED_ORDER_ITEMS = """SELECT order_id, order_item_id, product_id, seller_id,
shipping_limit_date, price, freight_value, _stg_file_name, _stg_load_time FROM order_item_feed"""

STAGED_ORDER_PAYMENTS = """SELECT order_id, payment_sequential, payment_type,
payment_installments, payment_value, _stg_file_name, _stg_load_time FROM payment_feed"""

STAGED_ORDER_REVIEWS = """SELECT review_id, order_id, review_score, review_comment_title,
review_comment_message, review_creation_date, review_answer_timestamp, created_at,
_stg_file_name, _stg_load_time FROM review_feed"""

STAGED_PRODUCTS = (
    "SELECT product_id, product_category_name, "
    + _number("product_name_lenght", "product_name_length", "DECIMAL(38,0)", True) + ", "
    + _number("product_description_lenght", "product_description_length", "DECIMAL(38,0)",
              True) + ", "
    + _number("product_photos_qty", "product_photos_qty", "DECIMAL(38,0)", True) + ", "
    + ", ".join(_number(c, c, "DECIMAL(10,2)", False) for c in
                ["product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"])
    + ", _stg_file_name, _stg_load_time FROM product_feed")

STAGED_SELLERS = """SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
_stg_file_name, _stg_load_time FROM seller_feed"""

STAGED_EXCHANGE_RATES = """SELECT rate_date, base_currency, target_currency, rate,
_loaded_at AS _stg_load_time FROM rate_feed"""

# Current (silver) rows, as common table expressions -------------------------

_CURRENT_ORDERS = (
    "cur_orders AS (SELECT order_id, customer_id, order_status, "
    + ", ".join(_parsed_time(c) for c in _MILESTONES) + ", created_at FROM ("
    + _latest("order_feed", "order_id",
              ["created_at", "_stg_load_time", "_stg_file_name", "customer_id", "order_status",
               *_MILESTONES], "WHERE order_id IS NOT NULL") + "))")

_CURRENT_CUSTOMERS = (
    "cur_customers AS (" + _latest(
        "customer_feed", "customer_id",
        ["created_at", "_stg_load_time", "_stg_file_name", "customer_unique_id",
         "customer_zip_code_prefix", "customer_city", "customer_state"],
        "WHERE customer_id IS NOT NULL") + ")")

_CURRENT_ITEMS = (
    "cur_items AS (" + _latest(
        "order_item_feed", "order_id, order_item_id",
        ["_stg_load_time", "_stg_file_name", "product_id", "seller_id", "shipping_limit_date",
         "price", "freight_value"]) + ")")

_CURRENT_PAYMENTS = (
    "cur_payments AS (" + _latest(
        "payment_feed", "order_id, payment_sequential",
        ["_stg_load_time", "_stg_file_name", "payment_type", "payment_installments",
         "payment_value"]) + ")")

_CURRENT_REVIEWS = (
    "cur_reviews AS (" + _latest(
        "review_feed", "review_id",
        ["created_at", "_stg_load_time", "_stg_file_name", "order_id", "review_score",
         "review_comment_title", "review_comment_message", "review_creation_date",
         "review_answer_timestamp"], "WHERE review_id IS NOT NULL") + ")")

_CURRENT_PRODUCTS = (
    "cur_products AS (" + _latest(
        "product_feed", "product_id",
        ["_stg_load_time", "_stg_file_name", "product_category_name", "product_name_lenght",
         "product_description_lenght", "product_photos_qty", "product_weight_g",
         "product_length_cm", "product_height_cm", "product_width_cm"],
        "WHERE product_id IS NOT NULL") + ")")

_CURRENT_SELLERS = (
    "cur_sellers AS (" + _latest(
        "seller_feed", "seller_id",
        ["_stg_load_time", "_stg_file_name", "seller_zip_code_prefix", "seller_city",
         "seller_state"], "WHERE seller_id IS NOT NULL") + ")")

_CURRENT_RATES = (
    "cur_rates AS (" + _latest(
        "rate_feed", "rate_date", ["_loaded_at", "base_currency", "target_currency", "rate"])
    + ")")

_FACT_ORDERS = """fact AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
         datediff('day', CAST(o.order_purchase_timestamp AS DATE),
                  CAST(o.order_delivered_customer_date AS DATE)) AS actual_delivery_days,
         p.total_payment_value
  FROM cur_orders o
  LEFT JOIN (SELECT order_id, sum(payment_value) AS total_payment_value
             FROM cur_payments GROUP BY order_id) p ON o.order_id = p.order_id)"""

_REVENUE = """revenue AS (
  SELECT o.order_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date, t.total_brl,
         r.rate AS brl_to_usd,
         round(t.total_brl * CAST(r.rate AS DECIMAL(12,6)), 2) AS total_usd
  FROM (SELECT * FROM cur_orders WHERE order_status = 'delivered'
        AND order_purchase_timestamp IS NOT NULL) o
  JOIN (SELECT order_id, sum(payment_value) AS total_brl FROM cur_payments
        GROUP BY order_id HAVING sum(payment_value) IS NOT NULL) t ON o.order_id = t.order_id
  ASOF LEFT JOIN (SELECT rate_date, rate FROM cur_rates WHERE rate_date IS NOT NULL) r
    ON CAST(o.order_purchase_timestamp AS DATE) >= r.rate_date)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Rollups --------------------------------------------------------------------

PAYMENT_TOTALS_PER_ORDER = _with(_CURRENT_PAYMENTS) + """SELECT order_id,
  sum(payment_value) AS total_payment_value,
  count(payment_sequential) AS total_payment_installments,
  max(payment_type) AS payment_type
FROM cur_payments GROUP BY order_id"""

ITEM_TOTALS_PER_ORDER = _with(_CURRENT_ITEMS) + """SELECT order_id,
  count(order_item_id) AS total_items, sum(price) AS total_price,
  sum(freight_value) AS total_freight
FROM cur_items GROUP BY order_id"""

REVIEW_MEAN_PER_ORDER = _with(_CURRENT_REVIEWS) + """SELECT order_id,
  avg(review_score) AS avg_review_score FROM cur_reviews GROUP BY order_id"""

SALES_PER_PRODUCT = _with(_CURRENT_ITEMS, _CURRENT_REVIEWS) + """SELECT i.product_id,
  count(DISTINCT i.order_id) AS total_orders,
  sum(i.order_item_id) AS total_units_sold,
  sum(i.price) AS total_revenue,
  """ + _exact_mean("i.price", 6, "avg_price") + """,
  sum(i.freight_value) AS total_freight,
  avg(r.avg_review_score) AS avg_review_score
FROM cur_items i
LEFT JOIN (SELECT order_id, avg(review_score) AS avg_review_score FROM cur_reviews
           GROUP BY order_id) r ON i.order_id = r.order_id
GROUP BY i.product_id"""

ORDER_STATS_PER_CUSTOMER = _with(_CURRENT_ORDERS, _CURRENT_PAYMENTS, _FACT_ORDERS) + """SELECT
  customer_id, count(*) AS total_orders,
  sum(total_payment_value) AS total_spent,
  """ + _exact_mean("total_payment_value", 6, "avg_order_value") + """,
  min(order_purchase_timestamp) AS first_order_date,
  max(order_purchase_timestamp) AS last_order_date,
  avg(actual_delivery_days) AS avg_delivery_days
FROM fact GROUP BY customer_id"""

RATE_IN_FORCE_PER_ORDER_DAY = _with(_CURRENT_ORDERS, _CURRENT_RATES) + """SELECT d.order_date,
  r.rate_date, r.rate
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS order_date FROM cur_orders
      WHERE order_purchase_timestamp IS NOT NULL) d
ASOF LEFT JOIN (SELECT rate_date, rate FROM cur_rates WHERE rate_date IS NOT NULL) r
  ON d.order_date >= r.rate_date"""

# Reports --------------------------------------------------------------------

CUSTOMERS_PER_SEGMENT = _with(_CURRENT_ORDERS, _CURRENT_PAYMENTS, _CURRENT_CUSTOMERS,
                              _FACT_ORDERS) + """SELECT customer_segment,
  count(*) AS customer_count
FROM (SELECT c.customer_id,
        CASE WHEN s.total_spent >= 1000 THEN 'High Value'
             WHEN s.total_spent >= 500 THEN 'Mid Value' ELSE 'Low Value' END AS customer_segment
      FROM cur_customers c
      LEFT JOIN (SELECT customer_id, sum(total_payment_value) AS total_spent FROM fact
                 GROUP BY customer_id) s ON c.customer_id = s.customer_id)
GROUP BY customer_segment ORDER BY customer_count DESC"""

REVENUE_PER_TIER = _with(_CURRENT_ITEMS, _CURRENT_PRODUCTS) + """SELECT performance_tier,
  count(*) AS product_count, round(sum(total_revenue), 2) AS total_revenue
FROM (SELECT p.product_id, s.total_revenue,
        CASE WHEN s.total_revenue >= 10000 THEN 'Top Performer'
             WHEN s.total_revenue >= 5000 THEN 'Mid Performer'
             ELSE 'Low Performer' END AS performance_tier
      FROM cur_products p
      LEFT JOIN (SELECT product_id, sum(price) AS total_revenue FROM cur_items
                 GROUP BY product_id) s ON p.product_id = s.product_id)
GROUP BY performance_tier ORDER BY total_revenue DESC NULLS FIRST"""

LATEST_DAILY_REVENUE = _with(_CURRENT_ORDERS, _CURRENT_PAYMENTS, _CURRENT_RATES,
                             _REVENUE) + """SELECT order_date, count(*) AS orders,
  round(sum(total_brl), 2) AS total_brl, round(sum(total_usd), 2) AS total_usd
FROM revenue GROUP BY order_date ORDER BY order_date DESC LIMIT 100"""

LATEST_TEN_DAYS_REVENUE = LATEST_DAILY_REVENUE.replace("LIMIT 100", "LIMIT 10")

LATEST_RAW_RATES = """SELECT rate_date, base_currency, target_currency, rate, _loaded_at
FROM rate_feed ORDER BY rate_date DESC, _loaded_at DESC LIMIT 10"""

CURRENT_ORDER_STATUSES = _with(_CURRENT_ORDERS) + "SELECT DISTINCT order_status FROM cur_orders"

RAW_AGAINST_CURRENT_ROWS = _with(
    _CURRENT_ORDERS, _CURRENT_CUSTOMERS, _CURRENT_ITEMS, _CURRENT_PAYMENTS, _CURRENT_REVIEWS,
    _CURRENT_PRODUCTS, _CURRENT_SELLERS, _CURRENT_RATES) + """
SELECT 'customers' AS entity, (SELECT count(*) FROM customer_feed) AS raw_rows,
       (SELECT count(*) FROM cur_customers) AS silver_rows
UNION ALL SELECT 'orders', (SELECT count(*) FROM order_feed), (SELECT count(*) FROM cur_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_item_feed),
       (SELECT count(*) FROM cur_items)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM payment_feed),
       (SELECT count(*) FROM cur_payments)
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM review_feed),
       (SELECT count(*) FROM cur_reviews)
UNION ALL SELECT 'products', (SELECT count(*) FROM product_feed),
       (SELECT count(*) FROM cur_products)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM seller_feed), (SELECT count(*) FROM cur_sellers)
UNION ALL SELECT 'exchange_rates', (SELECT count(*) FROM rate_feed),
       (SELECT count(*) FROM cur_rates)"""

# Checks ---------------------------------------------------------------------

STAGED_ORDERS_WITHOUT_STATUS = f"SELECT * FROM ({STAGED_ORDERS}) WHERE order_status IS NULL"

REPEATED_STAGED_CUSTOMER_IDS = """SELECT customer_id, count(*) AS occurrences
FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""

UNKNOWN_ORDER_STATUSES = _with(_CURRENT_ORDERS) + """SELECT order_status,
  count(*) AS occurrences FROM cur_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created',
   'approved')
GROUP BY order_status"""

ORDERS_WITHOUT_CUSTOMER = _with(_CURRENT_ORDERS, _CURRENT_CUSTOMERS) + """SELECT o.order_id,
  o.customer_id FROM cur_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.customer_id = o.customer_id)"""


def _first(source: str, keys: str, order: list[str], where: str = "") -> str:
    order_sql = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY {order_sql}) AS _rn FROM {source} {where}) WHERE _rn = 1")


_CUSTOMER_COLUMNS = ("customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, "
                     "customer_state, created_at, _stg_load_time, _stg_file_name")
_CUSTOMER_FIRST_ORDER = ["_stg_load_time", "_stg_file_name", "customer_unique_id",
                         "customer_zip_code_prefix", "customer_city", "customer_state",
                         "created_at"]
_CUTOFF = "TIMESTAMPTZ '2018-01-01 00:00:00+00'"

# Raw variant tables ----------------------------------------------------------

UNPACKED_ORDER_RECORDS = """SELECT order_id, customer_id, order_status, order_purchase_timestamp,
order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
order_estimated_delivery_date, created_at, _stg_file_name, _stg_load_time FROM order_feed"""

# Keyed customer store ----------------------------------------------------------

CUSTOMER_STORE_AFTER_INSERTS = _with(
    "stored AS (" + _first("customer_feed", "customer_id", _CUSTOMER_FIRST_ORDER,
                           f"WHERE customer_id IS NOT NULL AND _stg_load_time <= {_CUTOFF}")
    + ")",
    "arrived AS (" + _first("customer_feed", "customer_id", _CUSTOMER_FIRST_ORDER,
                            f"WHERE customer_id IS NOT NULL AND _stg_load_time > {_CUTOFF}")
    + ")") + f"""SELECT {_CUSTOMER_COLUMNS} FROM stored
UNION ALL SELECT {_CUSTOMER_COLUMNS} FROM arrived
WHERE customer_id NOT IN (SELECT customer_id FROM stored)"""

# Rates from landed responses --------------------------------------------------

_FLAT_RATES = """flat AS (
  SELECT fetch_id, fetched_at, CAST(d AS DATE) AS rate_date,
         json_extract_string(payload, '$.base') AS base_currency, 'USD' AS target_currency,
         CAST(json_extract(payload, '$.rates."' || d || '".USD') AS DOUBLE) AS rate
  FROM (SELECT fetch_id, fetched_at, payload, unnest(json_keys(payload, '$.rates')) AS d
        FROM rate_payloads)
  WHERE json_extract(payload, '$.rates."' || d || '".USD') IS NOT NULL)"""

RATES_PER_RESPONSE_AND_DAY = _with(_FLAT_RATES) + """SELECT fetch_id, rate_date, base_currency,
  target_currency, rate FROM flat"""

RATES_TO_APPEND = _with(_FLAT_RATES) + """SELECT rate_date, 'BRL' AS base_currency,
  'USD' AS target_currency, rate
FROM (SELECT f.*, row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at, fetch_id) AS n
      FROM flat f
      WHERE base_currency = 'BRL'
        AND rate_date >= (SELECT coalesce(max(rate_date) + 1, DATE '2016-01-02') FROM rate_feed)
        AND rate_date <= DATE '2019-01-02' - 1)
WHERE n = 1"""

# Change-feed streams folded to current state ------------------------------------

_ORDER_RAW_ORDER = ["created_at", "_stg_load_time", "_stg_file_name", "customer_id",
                    "order_status", *_MILESTONES]

CURRENT_ORDERS_WITH_LINEAGE = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(_parsed_time(c) for c in _MILESTONES)
    + ", created_at, _stg_load_time, _stg_file_name FROM ("
    + _latest("order_feed", "order_id", _ORDER_RAW_ORDER, "WHERE order_id IS NOT NULL") + ")")

CURRENT_ORDER_ITEMS_WITH_LINEAGE = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, "
    "freight_value, _stg_load_time, _stg_file_name FROM ("
    + _latest("order_item_feed", "order_id, order_item_id",
              ["_stg_load_time", "_stg_file_name", "product_id", "seller_id",
               "shipping_limit_date", "price", "freight_value"]) + ")")

CURRENT_PAYMENTS_WITH_LINEAGE = (
    "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, "
    "_stg_load_time, _stg_file_name FROM ("
    + _latest("payment_feed", "order_id, payment_sequential",
              ["_stg_load_time", "_stg_file_name", "payment_type", "payment_installments",
               "payment_value"]) + ")")

CURRENT_REVIEWS_WITH_LINEAGE = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    "review_creation_date, review_answer_timestamp, created_at, _stg_load_time, "
    "_stg_file_name FROM ("
    + _latest("review_feed", "review_id",
              ["created_at", "_stg_load_time", "_stg_file_name", "order_id", "review_score",
               "review_comment_title", "review_comment_message", "review_creation_date",
               "review_answer_timestamp"], "WHERE review_id IS NOT NULL") + ")")

CURRENT_PRODUCTS_WITH_LINEAGE = (
    "SELECT product_id, product_category_name, "
    + _number("product_name_lenght", "product_name_length", "DECIMAL(38,0)", True) + ", "
    + _number("product_description_lenght", "product_description_length", "DECIMAL(38,0)",
              True) + ", "
    + _number("product_photos_qty", "product_photos_qty", "DECIMAL(38,0)", True) + ", "
    + ", ".join(_number(c, c, "DECIMAL(10,2)", False) for c in
                ["product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"])
    + ", _stg_load_time, _stg_file_name FROM ("
    + _latest("product_feed", "product_id",
              ["_stg_load_time", "_stg_file_name", "product_category_name",
               "product_name_lenght", "product_description_lenght", "product_photos_qty",
               "product_weight_g", "product_length_cm", "product_height_cm",
               "product_width_cm"], "WHERE product_id IS NOT NULL") + ")")

# Landed files ingested into raw tables ------------------------------------------

_FEED_FILES = " UNION ALL ".join(
    f"SELECT _stg_file_name FROM {feed}" for feed in
    ["order_feed", "order_item_feed", "payment_feed", "review_feed", "customer_feed",
     "product_feed", "seller_feed"])

RECORDS_PER_LANDED_FILE = f"""SELECT split_part(_stg_file_name, '/', 1) AS entity,
  _stg_file_name AS file_name, count(*) AS rows
FROM ({_FEED_FILES}) GROUP BY _stg_file_name"""

RECORDS_PER_RELOADED_FILE = """SELECT split_part(_stg_file_name, '/', 1) AS entity,
  _stg_file_name AS file_name, count(*) AS rows
FROM (SELECT _stg_file_name FROM order_item_feed
      UNION ALL SELECT _stg_file_name FROM payment_feed) GROUP BY _stg_file_name"""

# Marts, without the run-time stamp and the title-cased city ---------------------

_ITEM_TOTALS = """item_totals AS (SELECT order_id, count(order_item_id) AS total_items,
  sum(price) AS total_price, sum(freight_value) AS total_freight FROM cur_items
  GROUP BY order_id)"""

_PAYMENT_TOTALS = """payment_totals AS (SELECT order_id,
  sum(payment_value) AS total_payment_value, max(payment_type) AS payment_type,
  count(payment_sequential) AS total_payment_installments FROM cur_payments GROUP BY order_id)"""

_ORDER_FACT = """order_fact AS (
  SELECT o.order_id, o.customer_id, """ + _title_case("c.customer_city") + """ AS customer_city,
         c.customer_state, o.order_status,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         datediff('day', CAST(o.order_purchase_timestamp AS DATE),
                  CAST(o.order_delivered_customer_date AS DATE)) AS actual_delivery_days,
         datediff('day', CAST(o.order_purchase_timestamp AS DATE),
                  CAST(o.order_estimated_delivery_date AS DATE)) AS estimated_delivery_days,
         i.total_items, i.total_price, i.total_freight, p.total_payment_value, p.payment_type,
         p.total_payment_installments
  FROM cur_orders o
  LEFT JOIN item_totals i ON o.order_id = i.order_id
  LEFT JOIN payment_totals p ON o.order_id = p.order_id
  LEFT JOIN cur_customers c ON o.customer_id = c.customer_id)"""

ORDER_FACT_ROWS = _with(_CURRENT_ORDERS, _CURRENT_CUSTOMERS, _CURRENT_ITEMS, _CURRENT_PAYMENTS,
                        _ITEM_TOTALS, _PAYMENT_TOTALS, _ORDER_FACT) + "SELECT * FROM order_fact"

CUSTOMER_DIMENSION_ROWS = _with(
    _CURRENT_ORDERS, _CURRENT_CUSTOMERS, _CURRENT_ITEMS, _CURRENT_PAYMENTS, _ITEM_TOTALS,
    _PAYMENT_TOTALS, _ORDER_FACT,
    """stats AS (SELECT customer_id, count(*) AS total_orders,
  sum(total_payment_value) AS total_spent,
  """ + _exact_mean("total_payment_value", 6, "avg_order_value") + """,
  min(order_purchase_timestamp) AS first_order_date,
  max(order_purchase_timestamp) AS last_order_date,
  avg(actual_delivery_days) AS avg_delivery_days FROM order_fact GROUP BY customer_id)""") + """
SELECT c.customer_id, c.customer_unique_id,
  """ + _title_case("c.customer_city") + """ AS customer_city, c.customer_state,
  coalesce(s.total_orders, 0) AS total_orders, coalesce(s.total_spent, 0) AS total_spent,
  coalesce(s.avg_order_value, 0) AS avg_order_value, s.first_order_date, s.last_order_date,
  coalesce(s.avg_delivery_days, 0) AS avg_delivery_days,
  CASE WHEN s.total_spent >= 1000 THEN 'High Value' WHEN s.total_spent >= 500 THEN 'Mid Value'
       ELSE 'Low Value' END AS customer_segment
FROM cur_customers c LEFT JOIN stats s ON c.customer_id = s.customer_id"""

PRODUCT_PERFORMANCE_ROWS = _with(_CURRENT_ITEMS, _CURRENT_REVIEWS, _CURRENT_PRODUCTS) + """
SELECT p.product_id, p.product_category_name,
  """ + _number("p.product_weight_g", "product_weight_g", "DECIMAL(10,2)", False) + """,
  s.total_orders, s.total_units_sold, s.total_revenue, s.avg_price, s.total_freight,
  round(s.avg_review_score, 2) AS avg_review_score,
  CASE WHEN s.total_revenue >= 10000 THEN 'Top Performer'
       WHEN s.total_revenue >= 5000 THEN 'Mid Performer' ELSE 'Low Performer' END
    AS performance_tier
FROM cur_products p
LEFT JOIN (SELECT i.product_id, count(DISTINCT i.order_id) AS total_orders,
  sum(i.order_item_id) AS total_units_sold, sum(i.price) AS total_revenue,
  """ + _exact_mean("i.price", 6, "avg_price") + """,
  sum(i.freight_value) AS total_freight, avg(r.avg_review_score) AS avg_review_score
  FROM cur_items i
  LEFT JOIN (SELECT order_id, avg(review_score) AS avg_review_score FROM cur_reviews
             GROUP BY order_id) r ON i.order_id = r.order_id
  GROUP BY i.product_id) s ON p.product_id = s.product_id"""

DELIVERED_REVENUE_ROWS = _with(_CURRENT_ORDERS, _CURRENT_PAYMENTS, _CURRENT_RATES) + """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
  CAST(o.order_purchase_timestamp AS DATE) AS order_date, t.total_brl, r.rate AS brl_to_usd,
  round(t.total_brl * CAST(r.rate AS DECIMAL(12,6)), 2) AS total_usd
FROM (SELECT * FROM cur_orders WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL) o
JOIN (SELECT order_id, sum(payment_value) AS total_brl FROM cur_payments
      GROUP BY order_id HAVING sum(payment_value) IS NOT NULL) t ON o.order_id = t.order_id
ASOF LEFT JOIN (SELECT rate_date, rate FROM cur_rates WHERE rate_date IS NOT NULL) r
  ON CAST(o.order_purchase_timestamp AS DATE) >= r.rate_date"""

# The quality suite and the refresh summary over all objects --------------------

_CUSTOMER_STATS = """customer_stats AS (SELECT customer_id,
  sum(total_payment_value) AS total_spent FROM order_fact GROUP BY customer_id)"""

_OBJECTS = [
    f"stg_orders AS ({STAGED_ORDERS})",
    f"stg_customers AS ({STAGED_CUSTOMERS})",
    f"stg_order_items AS ({STAGED_ORDER_ITEMS})",
    f"stg_order_payments AS ({STAGED_ORDER_PAYMENTS})",
    f"stg_order_reviews AS ({STAGED_ORDER_REVIEWS})",
    f"stg_products AS ({STAGED_PRODUCTS})",
    f"stg_sellers AS ({STAGED_SELLERS})",
    f"stg_exchange_rates AS ({STAGED_EXCHANGE_RATES})",
    _CURRENT_ORDERS, _CURRENT_CUSTOMERS, _CURRENT_ITEMS, _CURRENT_PAYMENTS, _CURRENT_REVIEWS,
    _CURRENT_PRODUCTS, _CURRENT_SELLERS, _CURRENT_RATES,
    "silver_orders AS (SELECT * FROM cur_orders)",
    "silver_customers AS (SELECT * FROM cur_customers)",
    "silver_order_items AS (SELECT * FROM cur_items)",
    "silver_order_payments AS (SELECT * FROM cur_payments)",
    "silver_order_reviews AS (SELECT * FROM cur_reviews)",
    "silver_products AS (SELECT * FROM cur_products)",
    "silver_sellers AS (SELECT * FROM cur_sellers)",
    "silver_exchange_rates AS (SELECT * FROM cur_rates)",
    _ITEM_TOTALS, _PAYMENT_TOTALS, _ORDER_FACT, _CUSTOMER_STATS,
    "fact_orders AS (SELECT * FROM order_fact)",
    """dim_customers AS (SELECT c.customer_id,
  CASE WHEN s.total_spent >= 1000 THEN 'High Value' WHEN s.total_spent >= 500 THEN 'Mid Value'
       ELSE 'Low Value' END AS customer_segment
  FROM cur_customers c LEFT JOIN customer_stats s ON c.customer_id = s.customer_id)""",
    """fact_product_performance AS (SELECT product_id FROM cur_products)""",
    """fact_revenue_usd AS (
  SELECT o.order_id, round(t.total_brl * CAST(r.rate AS DECIMAL(12,6)), 2) AS total_usd
  FROM (SELECT * FROM cur_orders WHERE order_status = 'delivered'
        AND order_purchase_timestamp IS NOT NULL) o
  JOIN (SELECT order_id, sum(payment_value) AS total_brl FROM cur_payments
        GROUP BY order_id HAVING sum(payment_value) IS NOT NULL) t ON o.order_id = t.order_id
  ASOF LEFT JOIN (SELECT rate_date, rate FROM cur_rates WHERE rate_date IS NOT NULL) r
    ON CAST(o.order_purchase_timestamp AS DATE) >= r.rate_date)""",
]

# The checks, one statement each: (object, column, check, failures).
_NOT_NULL = [
    ("stg_orders", "order_id"), ("stg_orders", "order_status"),
    ("stg_customers", "customer_id"), ("stg_order_items", "order_id"),
    ("stg_order_payments", "order_id"), ("stg_products", "product_id"),
    ("stg_sellers", "seller_id"), ("stg_exchange_rates", "rate_date"),
    ("stg_exchange_rates", "rate"), ("silver_orders", "order_id"),
    ("silver_orders", "order_status"), ("silver_orders", "customer_id"),
    ("silver_customers", "customer_id"), ("silver_sellers", "seller_id"),
    ("silver_products", "product_id"), ("silver_exchange_rates", "rate_date"),
    ("silver_exchange_rates", "rate"), ("fact_orders", "order_id"),
    ("fact_orders", "customer_id"), ("dim_customers", "customer_id"),
    ("fact_revenue_usd", "order_id"), ("fact_revenue_usd", "total_usd"),
]
_UNIQUE = [
    ("silver_orders", "order_id"), ("silver_customers", "customer_id"),
    ("silver_sellers", "seller_id"), ("silver_products", "product_id"),
    ("silver_exchange_rates", "rate_date"), ("fact_orders", "order_id"),
    ("dim_customers", "customer_id"), ("fact_revenue_usd", "order_id"),
]
_CHECKS = (
    [f"SELECT '{t}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"
     for t, c in _NOT_NULL]
    + [f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} "
       f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))" for t, c in _UNIQUE]
    + ["SELECT 'silver_orders', 'order_status', 'accepted_values', count(DISTINCT order_status) "
       "FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', "
       "'invoiced', 'processing', 'created', 'approved')) FROM silver_orders",
       "SELECT 'dim_customers', 'customer_segment', 'accepted_values', "
       "count(DISTINCT customer_segment) FILTER (WHERE customer_segment NOT IN "
       "('High Value', 'Mid Value', 'Low Value')) FROM dim_customers",
       "SELECT 'silver_orders', 'customer_id', 'relationships', count(*) FROM silver_orders o "
       "WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_customers c "
       "WHERE c.customer_id = o.customer_id)"]
)

QUALITY_SUITE_RESULTS = (
    "WITH " + ",\n".join(_OBJECTS)
    + "\nSELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM ("
    + "\nUNION ALL ".join(_CHECKS)
    + ") AS checks(table_name, column_name, check_name, failures)")

_COUNTED = [("bronze", f"stg_{e}") for e in
            ["customers", "orders", "order_items", "order_payments", "order_reviews",
             "products", "sellers", "exchange_rates"]] + \
    [("silver", f"silver_{e}") for e in
     ["customers", "orders", "order_items", "order_payments", "order_reviews", "products",
      "sellers", "exchange_rates"]] + \
    [("gold", t) for t in ["fact_orders", "dim_customers", "fact_product_performance",
                           "fact_revenue_usd"]]

OBJECT_ROW_COUNTS = (
    "WITH " + ",\n".join(_OBJECTS) + "\n"
    + "\nUNION ALL ".join(f"SELECT '{layer}' AS layer, '{t}' AS table_name, count(*) AS row_count "
                          f"FROM {t}" for layer, t in _COUNTED))


CURRENT_CUSTOMERS_WITH_LINEAGE = (
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, "
    + _title_case("customer_city") + " AS customer_city, customer_state, created_at, "
    "_stg_load_time, _stg_file_name FROM ("
    + _latest("customer_feed", "customer_id",
              ["created_at", "_stg_load_time", "_stg_file_name", "customer_unique_id",
               "customer_zip_code_prefix", "customer_city", "customer_state"],
              "WHERE customer_id IS NOT NULL") + ")")

CURRENT_SELLERS_WITH_LINEAGE = (
    "SELECT seller_id, seller_zip_code_prefix, " + _title_case("seller_city")
    + " AS seller_city, seller_state, _stg_file_name, _stg_load_time FROM ("
    + _latest("seller_feed", "seller_id",
              ["_stg_load_time", "_stg_file_name", "seller_zip_code_prefix", "seller_city",
               "seller_state"], "WHERE seller_id IS NOT NULL") + ")")

# Revenue rebuilt after appending fetched rates: appended dates all follow the
# last loaded one, so the rate table is the old one plus the appended rows.
REVENUE_AFTER_RATE_LOAD_ROWS = _with(
    _CURRENT_ORDERS, _CURRENT_PAYMENTS, _CURRENT_RATES, _FLAT_RATES,
    "appended AS (SELECT rate_date, rate FROM (SELECT f.*, row_number() OVER "
    "(PARTITION BY rate_date ORDER BY fetched_at, fetch_id) AS n FROM flat f "
    "WHERE base_currency = 'BRL' AND rate_date >= (SELECT coalesce(max(rate_date) + 1, "
    "DATE '2016-01-02') FROM rate_feed) AND rate_date <= DATE '2019-01-02' - 1) WHERE n = 1)",
    "rates_after AS (SELECT rate_date, rate FROM cur_rates WHERE rate_date IS NOT NULL "
    "UNION ALL SELECT rate_date, rate FROM appended)") + """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
  CAST(o.order_purchase_timestamp AS DATE) AS order_date, t.total_brl, r.rate AS brl_to_usd,
  round(t.total_brl * CAST(r.rate AS DECIMAL(12,6)), 2) AS total_usd
FROM (SELECT * FROM cur_orders WHERE order_status = 'delivered'
      AND order_purchase_timestamp IS NOT NULL) o
JOIN (SELECT order_id, sum(payment_value) AS total_brl FROM cur_payments
      GROUP BY order_id HAVING sum(payment_value) IS NOT NULL) t ON o.order_id = t.order_id
ASOF LEFT JOIN rates_after r ON CAST(o.order_purchase_timestamp AS DATE) >= r.rate_date"""

# Orders built from rows loaded by the cut-off, then refreshed with the rows
# whose created_at is above the first build's greatest created_at.
_ORDER_OUT = ("order_id, customer_id, order_status, "
              + ", ".join(_parsed_time(c) for c in _MILESTONES) + ", created_at")

ORDERS_AFTER_TWO_RUNS = _with(
    f"first_run AS (SELECT {_ORDER_OUT} FROM ("
    + _latest("order_feed", "order_id", _ORDER_RAW_ORDER,
              f"WHERE order_id IS NOT NULL AND _stg_load_time <= {_CUTOFF}") + "))",
    f"second_run AS (SELECT {_ORDER_OUT} FROM ("
    + _latest("order_feed", "order_id", _ORDER_RAW_ORDER,
              "WHERE order_id IS NOT NULL AND created_at > (SELECT coalesce(max(created_at), "
              "TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM first_run)") + "))") + """
SELECT * FROM first_run WHERE order_id NOT IN (SELECT order_id FROM second_run)
UNION ALL SELECT * FROM second_run"""

# Customers and products over time --------------------------------------------

PRODUCT_PAIRS = "WITH " + _CURRENT_ITEMS + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM cur_items
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL)
SELECT product_a, product_b, orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
    / (CAST(sa.orders AS DOUBLE) * sb.orders) AS lift
FROM pairs JOIN sold sa ON sa.product_id = product_a JOIN sold sb ON sb.product_id = product_b"""

# The winning row is looked for anew at every load time of a customer.
CUSTOMER_ADDRESS_PERIODS = """WITH moments AS (
  SELECT DISTINCT customer_id, _stg_load_time AS moment FROM customer_feed WHERE customer_id IS NOT NULL),
known AS (
  SELECT moment, f.*, row_number() OVER (PARTITION BY f.customer_id, moment ORDER BY
    created_at DESC NULLS FIRST, _stg_load_time DESC NULLS FIRST, _stg_file_name DESC NULLS FIRST,
    customer_unique_id DESC NULLS FIRST, customer_zip_code_prefix DESC NULLS FIRST,
    customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) AS place
  FROM moments m JOIN customer_feed f ON f.customer_id = m.customer_id AND f._stg_load_time <= moment),
held AS (
  SELECT customer_id, moment, {zip: customer_zip_code_prefix, city: """ + _title_case("customer_city") + """,
    state: customer_state} AS address FROM known WHERE place = 1),
changes AS (
  SELECT * FROM (SELECT *, lag(address) OVER (PARTITION BY customer_id ORDER BY moment) AS before,
    row_number() OVER (PARTITION BY customer_id ORDER BY moment) AS n FROM held)
  WHERE n = 1 OR address IS DISTINCT FROM before)
SELECT customer_id, address.zip AS customer_zip_code_prefix, address.city AS customer_city,
  address.state AS customer_state, moment AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment) AS valid_to FROM changes)"""

PEOPLE_BY_MONTHS_SINCE_FIRST_ORDER = "WITH " + ",\n".join(
    [_CURRENT_ORDERS, _CURRENT_CUSTOMERS, _CURRENT_PAYMENTS]) + """,
placed AS (SELECT customer_unique_id AS person, o.order_id,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM cur_orders o JOIN cur_customers c ON o.customer_id = c.customer_id
           WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
started AS (SELECT person, min(month) AS cohort_month FROM placed GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM started GROUP BY cohort_month),
spent AS (SELECT order_id, sum(payment_value) AS paid FROM cur_payments GROUP BY order_id)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INT) AS month_number,
  any_value(cohort_size) AS cohort_size, count(DISTINCT person) AS active_customers,
  count(DISTINCT person) / any_value(cohort_size) AS retention,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(20,2)) AS total_spent
FROM placed JOIN started USING (person) JOIN sizes USING (cohort_month) LEFT JOIN spent USING (order_id)
GROUP BY cohort_month, month"""


def _lost(entity: str, table: str, key: str, column: str, parsed: str) -> str:
    return (f"SELECT '{entity}' AS entity, {key} AS record_id, '{column}' AS column_name, "
            f"{column} AS raw_value, _stg_file_name, _stg_load_time FROM "
            f"(SELECT *, {parsed} FROM (SELECT *, {column} AS text FROM {table})) "
            f"WHERE {column} NOT IN ('', 'NaN') AND staged IS NULL")


UNREADABLE_DATES_AND_NUMBERS = "\nUNION ALL ".join(
    [_lost("orders", "order_feed", "order_id", c, _parsed_time("text").replace("AS text", "AS staged"))
     for c in _MILESTONES]
    + [_lost("products", "product_feed", "product_id", c, _number("text", "staged", "DECIMAL(38,0)", True))
       for c in ("product_name_lenght", "product_description_lenght", "product_photos_qty")]
    + [_lost("products", "product_feed", "product_id", c, _number("text", "staged", "DECIMAL(10,2)", False))
       for c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")])
