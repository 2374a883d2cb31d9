"""Independent statements of what the main tables hold, written as DuckDB SQL.

Tests register each landed table as a view under its own name, run these
statements and compare the rows with the Spark jobs.  They are a second,
plainly relational spelling of the same rules, not an execution path.
Timestamps are turned into UTC calendar dates explicitly, so the statements
do not depend on the DuckDB session's time zone.
"""

from __future__ import annotations

# Building blocks shared by the statements below.
CURRENT_ORDERS = """
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)"""

STAGED_ORDERS = CURRENT_ORDERS + """,
staged AS (
  SELECT id AS order_id, customer.id AS customer_id, CAST(timezone('UTC', created_at) AS DATE) AS order_date,
         financial_status,
         TRY_CAST(total_price AS DECIMAL(18,4)) - TRY_CAST(total_discounts AS DECIMAL(18,4)) AS net_sales,
         0.5 * TRY_CAST(total_line_items_price AS DECIMAL(18,4)) AS cogs,
         TRY_CAST(total_shipping_price_set.shop_money.amount AS DECIMAL(18,4)) AS shipping_cost,
         CAST(0 AS DECIMAL(18,4)) AS transaction_fee,
         TRY_CAST(total_discounts AS DECIMAL(18,4)) AS total_discounts,
         TRY_CAST(total_line_items_price AS DECIMAL(18,4)) AS total_line_items_price,
         product_id, product_title, product_quantity, product_price,
         TRY_CAST(total_price AS DECIMAL(18,4)) AS total_price,
         landing_site, referring_site, source_name, created_at
  FROM current_orders
)"""

RANKED_ORDERS = STAGED_ORDERS + """,
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS INTEGER)
         AS customer_order_rank
  FROM staged
)"""

CURRENT_META = """
current_meta AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id, date_start, publisher_platform ORDER BY loaded_at DESC) AS rn
    FROM meta_insights) WHERE rn = 1
)"""

CURRENT_TIKTOK = """
current_tiktok AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id, stat_time_day ORDER BY loaded_at DESC) AS rn
    FROM tiktok_reports) WHERE rn = 1
)"""

PRODUCT_ORDERS = RANKED_ORDERS + """,
product_orders AS (
  SELECT order_date AS date_day, product_id, product_title,
         SUM(net_sales) AS total_net_sales, SUM(cogs) AS total_cogs,
         SUM(shipping_cost) AS total_shipping_cost, SUM(transaction_fee) AS total_transaction_fee,
         SUM(total_discounts) AS total_discounts,
         SUM(product_price * product_quantity) AS product_revenue,
         SUM(product_price * product_quantity * 0.5) AS product_cogs,
         CAST(SUM(product_quantity) AS BIGINT) AS product_quantity,
         COUNT(DISTINCT order_id) AS total_orders,
         COUNT(*) FILTER (WHERE customer_order_rank = 1) AS first_time_orders,
         COUNT(DISTINCT customer_id) AS total_customers
  FROM ranked GROUP BY ALL
)"""

DAILY_SALES = PRODUCT_ORDERS + """,
daily_sales AS (
  SELECT date_day, SUM(total_net_sales) AS total_net_sales, SUM(total_cogs) AS total_cogs,
         SUM(total_shipping_cost) AS total_shipping_cost, SUM(total_transaction_fee) AS total_transaction_fee,
         CAST(SUM(total_orders) AS BIGINT) AS total_orders,
         CAST(SUM(first_time_orders) AS BIGINT) AS first_time_orders,
         CAST(SUM(total_customers) AS BIGINT) AS total_customers
  FROM product_orders GROUP BY date_day
)"""

AD_SPEND = CURRENT_META + "," + CURRENT_TIKTOK + """,
meta_spend AS (
  SELECT CAST(date_start AS DATE) AS date_day,
         SUM(CASE WHEN lower(publisher_platform) = 'facebook' THEN spend ELSE 0 END) AS facebook_spend,
         SUM(CASE WHEN lower(publisher_platform) = 'instagram' THEN spend ELSE 0 END) AS instagram_spend,
         SUM(spend) AS meta_total_spend
  FROM current_meta GROUP BY 1
),
tiktok_spend AS (
  SELECT CAST(substr(stat_time_day, 1, 10) AS DATE) AS date_day, SUM(spend) AS spend
  FROM current_tiktok GROUP BY 1
),
ad_spend AS (
  SELECT COALESCE(m.date_day, t.date_day) AS date_day,
         COALESCE(m.meta_total_spend, 0) + COALESCE(t.spend, 0) AS total_ad_spend,
         COALESCE(m.facebook_spend, 0) AS facebook_spend,
         COALESCE(m.instagram_spend, 0) AS instagram_spend,
         COALESCE(t.spend, 0) AS tiktok_spend
  FROM meta_spend m FULL OUTER JOIN tiktok_spend t ON m.date_day = t.date_day
)"""


def _div0(a: str, b: str) -> str:
    return f"COALESCE(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END, 0)"


KPIS = DAILY_SALES + "," + AD_SPEND + f""",
kpi_base AS (
  SELECT COALESCE(s.date_day, a.date_day) AS date_day,
         COALESCE(CAST(s.total_net_sales AS DOUBLE), 0) AS ns,
         COALESCE(CAST(s.total_cogs AS DOUBLE), 0) AS cogs,
         COALESCE(CAST(s.total_shipping_cost AS DOUBLE), 0) AS ship,
         COALESCE(CAST(s.total_transaction_fee AS DOUBLE), 0) AS fee,
         COALESCE(s.total_orders, 0) AS orders, COALESCE(s.first_time_orders, 0) AS first_orders,
         COALESCE(s.total_customers, 0) AS customers,
         COALESCE(a.total_ad_spend, 0) AS spend, COALESCE(a.facebook_spend, 0) AS fb,
         COALESCE(a.instagram_spend, 0) AS ig, COALESCE(a.tiktok_spend, 0) AS tt
  FROM daily_sales s FULL OUTER JOIN ad_spend a ON s.date_day = a.date_day
),
kpis AS (
  SELECT date_day, ns AS total_net_sales, spend AS total_ad_spend, fb AS facebook_spend,
         ig AS instagram_spend, tt AS tiktok_spend,
         ns - cogs - ship - fee - spend AS contribution_margin,
         {_div0('ns', 'fb + ig + tt')} AS mer_total_paid_ads,
         {_div0('ns', 'fb')} AS mer_facebook,
         {_div0('ns', 'ig')} AS mer_instagram,
         {_div0('spend', 'first_orders')} AS nc_cpa,
         {_div0('ns - cogs - ship - fee - spend', 'spend')} AS npoas,
         {_div0(_div0('ns', 'orders') + ' * ' + _div0('orders', 'customers'), _div0('spend', 'first_orders'))}
           AS ltv_cac_ratio
  FROM kpi_base
)"""

STAGED_ORDERS_SQL = "WITH" + STAGED_ORDERS + """
SELECT order_id, customer_id, order_date, financial_status, CAST(net_sales AS DOUBLE) AS net_sales,
       CAST(cogs AS DOUBLE) AS cogs, CAST(shipping_cost AS DOUBLE) AS shipping_cost,
       CAST(transaction_fee AS DOUBLE) AS transaction_fee, CAST(total_discounts AS DOUBLE) AS total_discounts,
       CAST(total_line_items_price AS DOUBLE) AS total_line_items_price,
       product_id, product_title, product_quantity, product_price
FROM staged"""

CUSTOMER_ORDER_RANK_SQL = "WITH" + RANKED_ORDERS + """
SELECT order_id, customer_id, order_date, customer_order_rank FROM ranked"""

STAGED_META_ADS_SQL = "WITH" + CURRENT_META + """
SELECT ad_id, CAST(date_start AS DATE) AS date_day, publisher_platform, spend FROM current_meta"""

STAGED_TIKTOK_ADS_SQL = "WITH" + CURRENT_TIKTOK + """
SELECT CAST(substr(stat_time_day, 1, 10) AS DATE) AS date_day, SUM(spend) AS spend FROM current_tiktok GROUP BY 1"""

DAILY_PRODUCT_ORDERS_SQL = "WITH" + PRODUCT_ORDERS + """
SELECT date_day, product_id, product_title, CAST(total_net_sales AS DOUBLE) AS total_net_sales,
       CAST(total_cogs AS DOUBLE) AS total_cogs, CAST(total_shipping_cost AS DOUBLE) AS total_shipping_cost,
       CAST(total_transaction_fee AS DOUBLE) AS total_transaction_fee,
       CAST(total_discounts AS DOUBLE) AS total_discounts, product_revenue, product_cogs, product_quantity,
       total_orders, first_time_orders, total_customers
FROM product_orders"""

DAILY_SALES_SQL = "WITH" + DAILY_SALES + """
SELECT date_day, CAST(total_net_sales AS DOUBLE) AS total_net_sales, CAST(total_cogs AS DOUBLE) AS total_cogs,
       CAST(total_shipping_cost AS DOUBLE) AS total_shipping_cost,
       CAST(total_transaction_fee AS DOUBLE) AS total_transaction_fee,
       total_orders, first_time_orders, total_customers
FROM daily_sales"""

META_SPEND_BY_PLATFORM_SQL = "WITH" + AD_SPEND + """
SELECT * FROM meta_spend"""

DAILY_AD_SPEND_SQL = "WITH" + AD_SPEND + """
SELECT * FROM ad_spend"""

DAILY_KPIS_SQL = "WITH" + KPIS + """
SELECT * FROM kpis ORDER BY date_day DESC"""

LTV_CAC_EXACT_SQL = "WITH" + KPIS + f""",
per_day AS (
  SELECT order_date AS date_day, COUNT(DISTINCT order_id) AS total_orders,
         COUNT(DISTINCT customer_id) AS total_customers_exact
  FROM staged GROUP BY 1
)
SELECT k.date_day, COALESCE(p.total_orders, 0) AS total_orders,
       COALESCE(p.total_customers_exact, 0) AS total_customers_exact,
       k.total_net_sales, k.nc_cpa,
       {_div0(_div0('k.total_net_sales', 'COALESCE(p.total_orders, 0)') + ' * ' +
              _div0('COALESCE(p.total_orders, 0)', 'COALESCE(p.total_customers_exact, 0)'), 'k.nc_cpa')}
         AS ltv_cac_ratio_exact
FROM kpis k LEFT JOIN per_day p ON k.date_day = p.date_day"""

STATEMENTS: dict[str, str] = {
    "staged_orders": STAGED_ORDERS_SQL,
    "customer_order_rank": CUSTOMER_ORDER_RANK_SQL,
    "staged_meta_ads": STAGED_META_ADS_SQL,
    "staged_tiktok_ads": STAGED_TIKTOK_ADS_SQL,
    "daily_product_orders": DAILY_PRODUCT_ORDERS_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "meta_spend_by_platform": META_SPEND_BY_PLATFORM_SQL,
    "daily_ad_spend": DAILY_AD_SPEND_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "ltv_cac_exact": LTV_CAC_EXACT_SQL,
}

# Orders and customers ------------------------------------------------------------

REFUNDS_BODY = """,
refunds AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE financial_status IN ('refunded', 'partially_refunded')) AS refunded_orders
  FROM current_orders GROUP BY 1
)"""
REFUNDS = CURRENT_ORDERS + REFUNDS_BODY

REFUND_RATE_DAILY_SQL = "WITH" + REFUNDS + """
SELECT date_day, orders, refunded_orders, CAST(refunded_orders AS DOUBLE) / orders AS refund_rate FROM refunds"""

CUSTOMER_SUMMARY_SQL = "WITH" + STAGED_ORDERS + """
SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       COUNT(*) AS orders, CAST(SUM(net_sales) AS DOUBLE) AS net_sales,
       COUNT(*) FILTER (WHERE financial_status IN ('refunded', 'partially_refunded')) AS refunded_orders,
       customer_id IN (SELECT id FROM shop_customers WHERE id IS NOT NULL) AS known_customer
FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COHORTS = RANKED_ORDERS + """,
cohort AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS cohort_month
  FROM ranked WHERE customer_id IS NOT NULL AND customer_order_rank = 1
),
cohorts AS (
  SELECT c.cohort_month,
         CAST(datediff('month', c.cohort_month, CAST(date_trunc('month', r.order_date) AS DATE)) AS INTEGER)
           AS months_since,
         COUNT(DISTINCT r.customer_id) AS active_customers, COUNT(*) AS orders,
         CAST(SUM(r.net_sales) AS DOUBLE) AS net_sales
  FROM ranked r JOIN cohort c USING (customer_id) GROUP BY 1, 2
)"""

FIRST_ORDER_COHORTS_SQL = "WITH" + COHORTS + "\nSELECT * FROM cohorts"

NEW_VS_RETURNING_MEASURED_SQL = "WITH" + RANKED_ORDERS + """,
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_date,
    COALESCE(SUM(CAST(net_sales AS DOUBLE)) FILTER (WHERE customer_id IS NOT NULL AND customer_order_rank = 1), 0) AS n,
    COALESCE(SUM(CAST(net_sales AS DOUBLE)) FILTER (WHERE customer_id IS NOT NULL AND customer_order_rank > 1), 0) AS r,
    COALESCE(SUM(CAST(net_sales AS DOUBLE)) FILTER (WHERE customer_id IS NULL), 0) AS g
  FROM ranked GROUP BY 1
)
SELECT month_date, n AS new_customer_sales, r AS returning_customer_sales, g AS guest_sales,
       CASE WHEN n + r + g = 0 THEN NULL ELSE n / (n + r + g) END AS new_share
FROM m"""

CUSTOMERS_BLANK_TO_NULL_SQL = """WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) AS rn
    FROM shop_customers) WHERE rn = 1
)
SELECT id, NULLIF(email, '') AS email, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
       NULLIF(phone, '') AS phone, NULLIF(state, '') AS state, NULLIF(tags, '') AS tags, NULLIF(note, '') AS note,
       NULLIF(total_spent, '') AS total_spent
FROM cur"""

ORDER_LINE_ITEMS_SQL = "WITH" + CURRENT_ORDERS + """,
items AS (
  SELECT id AS order_id, CAST(generate_subscripts(line_items, 1) - 1 AS INTEGER) AS line_index,
         unnest(line_items) AS li
  FROM current_orders
)
SELECT order_id, line_index, li.id AS line_item_id, li.product_id AS product_id, li.sku AS sku, li.title AS title,
       li.quantity AS quantity, li.price AS price
FROM items"""

DAILY_STATUS_PIVOT_SQL = "WITH" + CURRENT_ORDERS + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day,
  COUNT(*) FILTER (WHERE financial_status = 'authorized') AS authorized,
  COUNT(*) FILTER (WHERE financial_status = 'paid') AS paid,
  COUNT(*) FILTER (WHERE financial_status = 'partially_refunded') AS partially_refunded,
  COUNT(*) FILTER (WHERE financial_status = 'pending') AS pending,
  COUNT(*) FILTER (WHERE financial_status = 'refunded') AS refunded,
  COUNT(*) FILTER (WHERE financial_status = 'voided') AS voided
FROM current_orders GROUP BY 1"""

ORDER_VALUE_HISTOGRAM_SQL = "WITH" + STAGED_ORDERS + """
SELECT CAST(CASE WHEN net_sales < 0 THEN 0 WHEN net_sales >= 500 THEN 11
            ELSE 1 + floor(CAST(net_sales AS DOUBLE) / 500 * 10) END AS INTEGER) AS bucket,
       COUNT(*) AS orders
FROM staged WHERE net_sales IS NOT NULL GROUP BY 1"""

SHIPPING_DISTANCE_SQL = "WITH" + CURRENT_ORDERS + """,
loc AS (
  SELECT location_id, arg_max(location_latitude, level_id) AS lat, arg_max(location_longitude, level_id) AS lon
  FROM inventory_levels GROUP BY location_id
),
pairs AS (
  SELECT o.id AS order_id, o.location_id, radians(l.lat) AS p1, radians(o.shipping_address.latitude) AS p2,
         radians(l.lon) AS l1, radians(o.shipping_address.longitude) AS l2
  FROM current_orders o JOIN loc l ON o.location_id = l.location_id
  WHERE o.shipping_address.latitude IS NOT NULL AND o.shipping_address.longitude IS NOT NULL
)
SELECT order_id, location_id,
       2 * 3961 * asin(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2))) AS distance_mi,
       2 * 3961 * asin(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2))) * 1.60934
         AS distance_km
FROM pairs"""

REFERRER_HOSTS_SQL = "WITH" + STAGED_ORDERS + """
SELECT split_part(split_part(replace(replace(replace(referring_site, 'android-app://', ''), 'http://', ''),
                                      'https://', ''), '/', 1), '?', 1) AS host,
       COUNT(*) AS orders, CAST(SUM(net_sales) AS DOUBLE) AS net_sales
FROM staged WHERE referring_site IS NOT NULL GROUP BY 1"""

LANDING_PATHS_SQL = "WITH" + CURRENT_ORDERS + """,
s AS (SELECT replace(replace(landing_site, 'http://', ''), 'https://', '') AS s FROM current_orders
      WHERE landing_site IS NOT NULL),
p AS (SELECT s, CASE WHEN strpos(s, '/') > 0 THEN strpos(s, '/') ELSE strpos(s, '?') - 1 END AS p FROM s)
SELECT split_part(CASE WHEN p < 0 THEN s ELSE right(s, length(s) - p) END, '?', 1) AS landing_path,
       COUNT(*) AS orders
FROM p GROUP BY 1"""

UTM_CAMPAIGN_REVENUE_SQL = "WITH" + STAGED_ORDERS + """
SELECT NULLIF(regexp_extract(landing_site, '[?&]utm_source=([^&]*)', 1), '') AS utm_source,
       NULLIF(regexp_extract(landing_site, '[?&]utm_campaign=([^&]*)', 1), '') AS utm_campaign,
       COUNT(*) AS orders, CAST(SUM(net_sales) AS DOUBLE) AS net_sales
FROM staged GROUP BY 1, 2"""

# Carts ------------------------------------------------------------------------------

CARTS = """
carts AS (
  SELECT cart_token, MIN(event_time) AS first_event_time, MAX(event_time) AS last_event_time,
         CAST(timezone('UTC', MIN(event_time)) AS DATE) AS cart_day,
         bool_or(lower(trim(event_type)) = 'purchase') AS purchased,
         bool_or(lower(trim(event_type)) = 'item_added') AS has_item,
         bool_or(lower(trim(event_type)) = 'checkout_started') AS checkout_started,
         MAX(customer_id) AS customer_id,
         COUNT(DISTINCT event_id) FILTER (WHERE lower(trim(event_type)) = 'item_added') AS items_added
  FROM cart_events GROUP BY cart_token
),
cart_rates AS (
  SELECT cart_day AS date_day, COUNT(*) AS carts, COUNT(*) FILTER (WHERE NOT purchased) AS abandoned_carts,
         CAST(COUNT(*) FILTER (WHERE NOT purchased) AS DOUBLE) / COUNT(*) AS cart_abandon_rate
  FROM carts GROUP BY 1
)"""

CART_ABANDON_RATE_DAILY_SQL = "WITH" + CARTS + "\nSELECT * FROM cart_rates"

CART_FUNNEL_DAILY_SQL = "WITH" + CARTS + """
SELECT cart_day AS date_day, COUNT(*) AS carts, COUNT(*) FILTER (WHERE has_item) AS carts_with_item,
       COUNT(*) FILTER (WHERE checkout_started) AS carts_checkout, COUNT(*) FILTER (WHERE purchased) AS carts_purchased
FROM carts GROUP BY 1"""

ABANDONED_CARTS_SQL = "WITH" + CARTS + """
SELECT cart_token, customer_id, cart_day, first_event_time, last_event_time, items_added, checkout_started
FROM carts WHERE NOT purchased"""

# Stock --------------------------------------------------------------------------------

VELOCITY_BODY = """,
cal AS (
  SELECT CAST(unnest(generate_series(MIN(CAST(timezone('UTC', created_at) AS DATE)), MAX(CAST(timezone('UTC', created_at) AS DATE)), INTERVAL 1 DAY))
              AS DATE) AS d
  FROM current_orders
),
covering AS (
  SELECT c.d, i.product_id, i.location_id, i.available,
         row_number() OVER (PARTITION BY c.d, i.product_id, i.location_id ORDER BY i.valid_from DESC, i.level_id DESC) AS rn
  FROM cal c JOIN inventory_levels i
    ON i.valid_from <= timezone('UTC', CAST(c.d AS TIMESTAMP)) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
   AND (i.valid_to IS NULL OR i.valid_to > timezone('UTC', CAST(c.d AS TIMESTAMP)) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
),
stock AS (SELECT d, product_id, SUM(available) AS stock FROM covering WHERE rn = 1 GROUP BY 1, 2),
sold AS (
  SELECT product_id, CAST(timezone('UTC', created_at) AS DATE) AS od, SUM(product_quantity) AS q
  FROM current_orders WHERE financial_status <> 'voided' AND product_id IS NOT NULL GROUP BY 1, 2
),
stock_units AS (
  SELECT s.d, s.product_id, s.stock,
         COALESCE((SELECT SUM(q) FROM sold WHERE sold.product_id = s.product_id
                   AND sold.od BETWEEN s.d - INTERVAL 29 DAY AND s.d), 0) AS units
  FROM stock s
),
alerts AS (
  SELECT c.d AS date_day,
    COUNT(su.product_id) FILTER (WHERE su.stock > 0 AND su.units > 0 AND su.stock / (su.units / 30.0) <= 7)
      AS high_velocity_alerts,
    COUNT(su.product_id) FILTER (WHERE su.stock > 0 AND su.units = 0) AS low_velocity_alerts
  FROM cal c LEFT JOIN stock_units su ON su.d = c.d GROUP BY 1
)"""
VELOCITY = CURRENT_ORDERS + VELOCITY_BODY

VELOCITY_ALERTS_SQL = "WITH" + VELOCITY + "\nSELECT * FROM alerts"

STOCK_COVER_SQL = "WITH" + CURRENT_ORDERS + """,
covering AS (
  SELECT i.product_id, i.available,
         row_number() OVER (PARTITION BY i.product_id, i.location_id ORDER BY i.valid_from DESC, i.level_id DESC) AS rn
  FROM inventory_levels i
  WHERE i.valid_from <= TIMESTAMPTZ '2025-12-31 23:59:59.999999+00'
    AND (i.valid_to IS NULL OR i.valid_to > TIMESTAMPTZ '2025-12-31 23:59:59.999999+00')
),
stock AS (SELECT product_id, SUM(available) AS stock FROM covering WHERE rn = 1 GROUP BY 1),
sold AS (
  SELECT product_id, SUM(product_quantity) AS units FROM current_orders
  WHERE financial_status <> 'voided' AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
  GROUP BY 1
),
p AS (SELECT DISTINCT product_id FROM inventory_levels)
SELECT p.product_id, CAST(COALESCE(s.stock, 0) AS BIGINT) AS stock, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN COALESCE(u.units, 0) = 0 THEN NULL ELSE COALESCE(s.stock, 0) / (u.units / 30.0) END AS days_left,
       COALESCE(CASE WHEN COALESCE(u.units, 0) = 0 THEN NULL ELSE COALESCE(s.stock, 0) / (u.units / 30.0) END <= 5, false)
         AS low_stock
FROM p LEFT JOIN stock s USING (product_id) LEFT JOIN sold u USING (product_id)"""

# Dashboard ------------------------------------------------------------------------------

HEALTH = KPIS + REFUNDS_BODY + VELOCITY_BODY + "," + CARTS + f""",
health AS (
  SELECT k.date_day, k.total_net_sales AS net_sales,
         k.total_net_sales - COALESCE(CAST(s.total_cogs AS DOUBLE), 0) AS gross_margin,
         k.total_ad_spend AS ad_spend, {_div0('k.total_net_sales', 'k.total_ad_spend')} AS marketing_efficiency,
         c.cart_abandon_rate, CAST(r.refunded_orders AS DOUBLE) / r.orders AS refund_rate,
         COALESCE(a.high_velocity_alerts, 0) AS high_velocity_alerts,
         COALESCE(a.low_velocity_alerts, 0) AS low_velocity_alerts
  FROM kpis k LEFT JOIN daily_sales s ON s.date_day = k.date_day
  LEFT JOIN cart_rates c ON c.date_day = k.date_day
  LEFT JOIN refunds r ON r.date_day = k.date_day
  LEFT JOIN alerts a ON a.date_day = k.date_day
)"""

DAILY_HEALTH_SQL = "WITH" + HEALTH + "\nSELECT * FROM health"


def _nz(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END"


ATTAINMENT = HEALTH + f""",
att AS (
  SELECT *, net_sales / 5000 AS sales_ach, gross_margin / 3000 AS margin_ach, ad_spend / 1500 AS spend_ach,
         marketing_efficiency / 3.5 AS mer_ach, cart_abandon_rate / 0.6 AS abandon_ach, refund_rate / 0.06 AS refund_ach
  FROM health WHERE date_day BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
),
att2 AS (
  SELECT *, COALESCE(sales_ach >= 1 AND margin_ach >= 1 AND mer_ach >= 1 AND spend_ach <= 1 AND abandon_ach <= 1
                     AND refund_ach <= 1 AND high_velocity_alerts = 0 AND low_velocity_alerts = 0, false) AS on_target
  FROM att
)"""

TARGET_ATTAINMENT_DAILY_SQL = "WITH" + ATTAINMENT + """
SELECT date_day, sales_ach, margin_ach, spend_ach, mer_ach, abandon_ach, refund_ach, on_target
FROM att2 ORDER BY date_day DESC"""

HEALTH_CHECK_LATEST_SQL = "WITH" + ATTAINMENT + """
SELECT date_day, net_sales, ad_spend, refund_rate, sales_ach, spend_ach, refund_ach, on_target
FROM att2 ORDER BY date_day DESC LIMIT 1"""

METRIC_TREND_SQL = "WITH" + HEALTH + """,
pts AS (
  SELECT date_day, net_sales AS metric_value, CAST(epoch(CAST(date_day AS TIMESTAMP)) AS DOUBLE) AS x
  FROM health WHERE date_day BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
),
fit AS (
  SELECT CASE WHEN COUNT(DISTINCT x) FILTER (WHERE metric_value IS NOT NULL) < 2 THEN NULL
              ELSE regr_slope(metric_value, x) END AS slope,
         CASE WHEN COUNT(DISTINCT x) FILTER (WHERE metric_value IS NOT NULL) < 2 THEN NULL
              ELSE regr_intercept(metric_value, x) END AS intercept
  FROM pts
)
SELECT date_day, metric_value, slope * x + intercept AS trend_line, slope,
       CASE WHEN slope IS NULL THEN NULL ELSE slope >= 0 END AS slope_good
FROM pts, fit"""

PERIOD = HEALTH + """,
period AS (
  SELECT SUM(net_sales) AS s, SUM(ad_spend) AS a FROM health
  WHERE date_day BETWEEN DATE '2025-12-25' AND DATE '2025-12-31'
)"""

PERIOD_TOTALS_SQL = "WITH" + PERIOD + """
SELECT s AS total_net_sales, a AS total_ad_spend, s / 45 AS total_simulated_orders FROM period"""

CHANNELS = PERIOD + f""",
ch(channel, type, o, p, m) AS (VALUES
  ('SEO', 'Organic', 0.12, 0.0, 0.0), ('Social Media', 'Organic', 0.08, 0.0, 0.0), ('Email', 'Organic', 0.10, 0.0, 0.0),
  ('FB Ads', 'Paid', 0.40, 0.4, 0.15), ('Instagram Ads', 'Paid', 0.10, 0.2, 0.15), ('TikTok Ads', 'Paid', 0.20, 0.3, 0.12)),
base AS (
  SELECT channel, type, m, s / 45 * o AS orders, s * o AS revenue, a * p AS spend FROM ch, period
),
channels AS (
  SELECT channel, type, orders, revenue, spend,
         orders * CASE WHEN type = 'Paid' THEN 25 ELSE 100 END AS impressions,
         orders * CASE WHEN type = 'Paid' THEN 5 ELSE 10 END AS clicks,
         orders * 2 AS carts,
         CASE WHEN type = 'Paid' THEN 0.20 ELSE 0.10 END AS ctr,
         CASE WHEN type = 'Paid' THEN 0.20 ELSE 0.10 END AS cvr,
         0.40 AS atc_rate,
         CASE WHEN spend > 0 THEN {_nz('spend', 'orders * 25')} * 1000 ELSE 0 END AS cpm,
         CASE WHEN spend > 0 THEN {_nz('spend', 'orders * 5')} ELSE 0 END AS cpc,
         CASE WHEN spend > 0 THEN {_nz('spend', 'orders * 2')} ELSE 0 END AS atc_cost,
         CASE WHEN spend > 0 THEN {_nz('spend', 'orders')} ELSE 0 END AS cac,
         CASE WHEN spend > 0 THEN {_nz('revenue', 'spend')} ELSE 0 END AS roas,
         {_nz('revenue', 'orders')} AS aov,
         CASE WHEN type = 'Organic' THEN 0 ELSE {_nz('revenue * m', 'spend')} END AS poas
  FROM base
)"""

CHANNEL_HEALTH_SQL = "WITH" + CHANNELS + "\nSELECT * FROM channels"

FUNNEL = CHANNELS + """,
types(type) AS (VALUES ('Organic'), ('Paid')),
sums AS (
  SELECT type, SUM(impressions) AS i, SUM(clicks) AS c, SUM(carts) AS k, SUM(orders) AS o, SUM(revenue) AS r,
         SUM(spend) AS sp
  FROM channels GROUP BY type
),
funnel AS (
  SELECT t.type, COALESCE(i, 0) AS impressions, COALESCE(c, 0) AS clicks, COALESCE(k, 0) AS carts,
         COALESCE(o, 0) AS orders, COALESCE(r, 0) AS revenue,
         CASE WHEN t.type = 'Paid' THEN COALESCE(sp, 0) END AS spend,
         CASE WHEN t.type = 'Paid' THEN CASE WHEN COALESCE(o, 0) = 0 THEN 0 ELSE COALESCE(r, 0) / o END END AS aov
  FROM types t LEFT JOIN sums USING (type)
)"""

FUNNEL_TOTALS_SQL = "WITH" + FUNNEL + "\nSELECT * FROM funnel"

FUNNEL_STEPS_SQL = "WITH" + FUNNEL + """
SELECT type, 'Impressions' AS step, impressions AS val FROM funnel
UNION ALL SELECT type, 'Clicks', clicks FROM funnel
UNION ALL SELECT type, 'Carts', carts FROM funnel
UNION ALL SELECT type, 'Orders', orders FROM funnel"""

PLATFORM_COMPARISON_SQL = "WITH" + PERIOD + f""",
pl(platform, ss, sh, m, cvr, aov) AS (VALUES ('Meta', 0.7, 0.6, 0.15, 0.024, 48.0), ('TikTok', 0.3, 0.4, 0.12, 0.018, 42.0))
SELECT platform, a * ss AS spend, {_nz('s * sh', 'a * ss')} AS roas, {_nz('s * sh * m', 'a * ss')} AS poas,
       CAST(cvr AS DOUBLE) AS cvr, {_nz('a * ss', _nz('s * sh', 'aov'))} AS cac
FROM pl, period"""

PRODUCT_PROFIT_RANKING_SQL = "WITH" + PRODUCT_ORDERS + """,
pp AS (
  SELECT product_id, MAX(product_title) AS product_title, CAST(SUM(total_net_sales) AS DOUBLE) AS net_sales,
         CAST(SUM(COALESCE(total_net_sales, 0) - COALESCE(total_cogs, 0) - COALESCE(total_shipping_cost, 0)
                  - COALESCE(total_transaction_fee, 0)) AS DOUBLE) AS profit
  FROM product_orders WHERE date_day BETWEEN DATE '2025-12-25' AND DATE '2025-12-31' GROUP BY product_id
)
SELECT product_id, product_title, net_sales, profit,
       CASE WHEN net_sales = 0 THEN NULL ELSE profit / net_sales END AS margin, profit <= 0 AS loss_flag,
       CAST(rank() OVER (ORDER BY profit DESC) AS INTEGER) AS profit_rank
FROM pp"""

ROLLUP = HEALTH + """,
rollup AS (
  SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_date, SUM(net_sales) AS net_sales,
         SUM(gross_margin) AS gross_margin, SUM(ad_spend) AS ad_spend, AVG(refund_rate) AS refund_rate
  FROM health WHERE date_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1
)"""

MONTHLY_ROLLUP_SQL = "WITH" + ROLLUP + "\nSELECT * FROM rollup"

MONTHLY_PNL_SQL = "WITH" + ROLLUP + f""",
p AS (
  SELECT month_date, {_nz('net_sales', '1 - refund_rate')} AS gross_sales,
         {_nz('net_sales', '1 - refund_rate')} * refund_rate AS returns_val,
         net_sales - gross_margin AS cogs_val, 0.05 * net_sales AS shipping_val,
         gross_margin - ad_spend - 0.05 * net_sales AS contribution_margin_val, 0.15 * net_sales AS fixed_opex_val,
         gross_margin - ad_spend - 0.05 * net_sales - 0.15 * net_sales AS net_profit_val
  FROM rollup
)
SELECT *, {_nz('contribution_margin_val', 'gross_sales')} AS cm_pct, {_nz('net_profit_val', 'gross_sales')} AS net_margin_pct,
       lag(net_profit_val) OVER (ORDER BY month_date) AS prev_month_profit,
       {_nz('net_profit_val - lag(net_profit_val) OVER (ORDER BY month_date)', 'lag(net_profit_val) OVER (ORDER BY month_date)')}
         AS profit_growth_mom
FROM p"""

MONTHLY_UNIT_ECONOMICS_SQL = "WITH" + ROLLUP + f""",
u AS (SELECT *, NULLIF(net_sales, 0) / 45 + 1 AS n FROM rollup)
SELECT month_date, {_nz('ad_spend', 'n')} AS cac_val, {_nz('net_sales', 'n')} * 2.5 AS ltv_val,
       {_nz(_nz('net_sales', 'n') + ' * 2.5', _nz('ad_spend', 'n'))} AS ltv_to_cac,
       {_nz('net_sales', 'ad_spend + 1')} * 1.2 AS ltv_cac_val,
       0.65 * net_sales AS new_customer_rev, 0.35 * net_sales AS returning_customer_rev
FROM u"""

DAILY_KPIS_LONG_SQL = "WITH" + KPIS + """
UNPIVOT (SELECT * FROM kpis) ON COLUMNS(* EXCLUDE (date_day)) INTO NAME field_name VALUE value"""

DAILY_KPIS_GAP_FILLED_SQL = "WITH" + KPIS + """,
cal AS (SELECT CAST(unnest(generate_series(MIN(date_day), MAX(date_day), INTERVAL 1 DAY)) AS DATE) AS date_day FROM kpis)
SELECT cal.date_day, COALESCE(total_net_sales, 0) AS total_net_sales, COALESCE(total_ad_spend, 0) AS total_ad_spend,
       COALESCE(facebook_spend, 0) AS facebook_spend, COALESCE(instagram_spend, 0) AS instagram_spend,
       COALESCE(tiktok_spend, 0) AS tiktok_spend, COALESCE(contribution_margin, 0) AS contribution_margin,
       COALESCE(mer_total_paid_ads, 0) AS mer_total_paid_ads, COALESCE(mer_facebook, 0) AS mer_facebook,
       COALESCE(mer_instagram, 0) AS mer_instagram, COALESCE(nc_cpa, 0) AS nc_cpa, COALESCE(npoas, 0) AS npoas,
       COALESCE(ltv_cac_ratio, 0) AS ltv_cac_ratio
FROM cal LEFT JOIN kpis USING (date_day)"""

# Ads ------------------------------------------------------------------------------------

LATEST_DIMS = """
latest_meta_ads AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM meta_ads) WHERE rn = 1
),
latest_tiktok_ads AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM tiktok_ads) WHERE rn = 1
)"""

ACTIONS_TYPE = """'[{"action_type":"VARCHAR","value":"VARCHAR"}]'"""


def _purchase_value(col: str) -> str:
    return (f"(list_filter(CASE WHEN json_valid({col}) THEN from_json({col}, {ACTIONS_TYPE}) END, "
            "lambda x: x.action_type = 'offsite_conversion.fb_pixel_purchase'))[1].value")


REPORT_ROWS = CURRENT_META + "," + CURRENT_TIKTOK + "," + LATEST_DIMS + f""",
report_rows AS (
  SELECT 'meta' AS platform, adset_id AS group_id, ad_id, CAST(date_start AS DATE) AS date_day, publisher_platform,
         campaign_id, spend, impressions, clicks,
         COALESCE(TRY_CAST({_purchase_value('actions')} AS BIGINT), 0) AS conversions,
         COALESCE(TRY_CAST({_purchase_value('action_values')} AS DOUBLE), 0) AS conversion_value
  FROM current_meta
  UNION ALL
  SELECT 'tiktok', a.adgroup_id, r.ad_id, CAST(substr(r.stat_time_day, 1, 10) AS DATE), NULL, a.campaign_id, r.spend,
         r.impressions, r.clicks, r.conversions, r.conversion_value
  FROM current_tiktok r LEFT JOIN latest_tiktok_ads a ON a.id = r.ad_id
)"""


def _efficiency_sql(key: str) -> str:
    return "WITH" + REPORT_ROWS + f""",
e AS (
  SELECT platform, {key}, SUM(spend) AS spend, CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(conversions) AS BIGINT) AS conversions,
         SUM(conversion_value) AS conversion_value
  FROM report_rows GROUP BY platform, {key}
)
SELECT *, {_div0('spend', 'clicks')} AS cpc, {_div0('clicks', 'impressions')} AS ctr,
       {_div0('conversion_value', 'spend')} AS roas
FROM e"""


AD_EFFICIENCY_BY_AD_SQL = _efficiency_sql("ad_id")
AD_EFFICIENCY_BY_CAMPAIGN_SQL = _efficiency_sql("campaign_id")

CAMPAIGN_SPEND_DAILY_SQL = "WITH" + REPORT_ROWS + """
SELECT platform, campaign_id, date_day, SUM(spend) AS spend FROM report_rows GROUP BY ALL"""

LATEST_AD_VERSIONS_SQL = "WITH" + LATEST_DIMS + """
SELECT 'meta' AS platform, id AS ad_id, name, status, adset_id AS group_id, campaign_id, updated_time FROM latest_meta_ads
UNION ALL
SELECT 'tiktok', id, name, status, adgroup_id, campaign_id, updated_time FROM latest_tiktok_ads"""

AD_HIERARCHY_SQL = "WITH" + CURRENT_META + "," + CURRENT_TIKTOK + "," + LATEST_DIMS + """
SELECT 'meta' AS platform, r.ad_id, CAST(r.date_start AS DATE) AS date_day, r.publisher_platform, r.spend,
       r.impressions, r.clicks, a.adset_id AS group_id, a.campaign_id
FROM current_meta r LEFT JOIN latest_meta_ads a ON a.id = r.ad_id
UNION ALL
SELECT 'tiktok', r.ad_id, CAST(substr(r.stat_time_day, 1, 10) AS DATE), NULL, r.spend, r.impressions, r.clicks,
       a.adgroup_id, a.campaign_id
FROM current_tiktok r LEFT JOIN latest_tiktok_ads a ON a.id = r.ad_id"""

META_ACTION_METRICS_SQL = "WITH" + CURRENT_META + f""",
parsed AS (
  SELECT ad_id, date_start, publisher_platform,
         CASE WHEN json_valid(actions) THEN from_json(actions, {ACTIONS_TYPE}) END AS a,
         CASE WHEN json_valid(action_values) THEN from_json(action_values, {ACTIONS_TYPE}) END AS v
  FROM current_meta
),
types AS (
  SELECT DISTINCT ad_id, date_start, publisher_platform, t AS action_type, a, v
  FROM (SELECT *, unnest(list_concat(COALESCE(list_transform(a, lambda x: x.action_type), []),
                                     COALESCE(list_transform(v, lambda x: x.action_type), []))) AS t FROM parsed)
)
SELECT ad_id, date_start, publisher_platform, action_type,
       TRY_CAST((list_filter(a, lambda x: x.action_type = action_type))[1].value AS BIGINT) AS action_count,
       TRY_CAST((list_filter(v, lambda x: x.action_type = action_type))[1].value AS DOUBLE) AS action_value
FROM types"""

AD_TARGETING_ROWS_SQL = """WITH
latest_sets AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM meta_adsets) WHERE rn = 1
),
latest_groups AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM tiktok_adgroups) WHERE rn = 1
),
lists AS (
  SELECT 'meta' AS platform, id AS group_id, 'country' AS kind,
         CASE WHEN json_valid(targeting) THEN from_json(targeting, '{"geo_locations":{"countries":["VARCHAR"]}}').geo_locations.countries END AS items
  FROM latest_sets
  UNION ALL
  SELECT 'tiktok', id, 'age_group',
         CASE WHEN json_valid(targeting) THEN from_json(targeting, '{"age_groups":["VARCHAR"]}').age_groups END
  FROM latest_groups
)
SELECT platform, group_id, kind AS dimension, unnest(items) AS value FROM lists WHERE len(items) > 0
UNION ALL
SELECT platform, group_id, NULL, NULL FROM lists WHERE items IS NULL OR len(items) = 0"""

INSIGHT_SURROGATE_KEYS_SQL = "WITH" + CURRENT_META + """
SELECT ad_id, date_start, publisher_platform,
       md5(ad_id || '-' || date_start || '-' || COALESCE(publisher_platform, '_dbt_utils_surrogate_key_null_'))
         AS insight_key
FROM current_meta"""

PUBLISHER_PLATFORM_VALUES_SQL = "WITH" + CURRENT_META + """
SELECT publisher_platform, COUNT(*) AS rows,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, publisher_platform) AS INTEGER) AS value_rank
FROM current_meta WHERE publisher_platform IS NOT NULL GROUP BY 1"""

META_INSIGHTS_MERGE_SQL = "WITH" + CURRENT_META + "\nSELECT * FROM current_meta"
TIKTOK_REPORTS_MERGE_SQL = "WITH" + CURRENT_TIKTOK + "\nSELECT * FROM current_tiktok"

AD_CATALOG_UNION_SQL = """
SELECT 'meta_ads' AS source_table, id, name, status, adset_id, campaign_id, created_time, updated_time, loaded_at,
       CAST(NULL AS VARCHAR) AS adgroup_id, CAST(NULL AS VARCHAR) AS advertiser_id FROM meta_ads
UNION ALL
SELECT 'tiktok_ads', id, name, status, NULL, campaign_id, created_time, updated_time, loaded_at, adgroup_id,
       advertiser_id FROM tiktok_ads"""

# Checks ------------------------------------------------------------------------------------

ORDER_TOTAL_CHECK_SQL = "WITH" + CURRENT_ORDERS + """,
t AS (
  SELECT id AS order_id, TRY_CAST(total_price AS DECIMAL(18,4)) AS tp,
         COALESCE(TRY_CAST(total_line_items_price AS DECIMAL(18,4)), 0)
         + COALESCE(TRY_CAST(total_shipping_price_set.shop_money.amount AS DECIMAL(18,4)), 0)
         + COALESCE(TRY_CAST(total_tax AS DECIMAL(18,4)), 0) AS e
  FROM current_orders
)
SELECT order_id, CAST(tp AS DOUBLE) AS total_price, CAST(e AS DOUBLE) AS expected_total,
       CAST(tp - e AS DOUBLE) AS difference
FROM t WHERE tp IS NOT NULL AND tp <> e"""

DISCOUNT_RANGE_CHECK_SQL = "WITH" + STAGED_ORDERS + """
SELECT order_id, CAST(total_discounts AS DOUBLE) AS total_discounts, CAST(total_price AS DOUBLE) AS total_price
FROM staged WHERE total_discounts < 0 OR total_discounts > total_price"""

DENIED_EVENT_TYPES_SQL = """
SELECT event_type, COUNT(*) AS rows FROM cart_events WHERE event_type IN ('heartbeat', 'test', 'debug') GROUP BY 1"""

PRODUCT_TITLE_NOT_BLANK_SQL = """WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) AS rn
    FROM shop_products) WHERE rn = 1
)
SELECT id, title FROM cur WHERE trim(title, ' ') = ''"""

DAILY_EMAIL_PRESENCE_SQL = "WITH" + CURRENT_ORDERS + """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day, COUNT(*) AS orders FROM current_orders GROUP BY 1
HAVING COUNT(customer.email) = 0"""

AD_SPEND_NOT_CONSTANT_SQL = "WITH" + CURRENT_META + """
SELECT ad_id, MAX(spend) AS spend, COUNT(*) AS report_rows FROM current_meta GROUP BY ad_id
HAVING COUNT(DISTINCT spend) = 1"""

CUSTOMER_ID_FILL_RATE_SQL = "WITH" + CURRENT_ORDERS + """,
f AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day, CAST(COUNT(customer.id) AS DOUBLE) / COUNT(*) AS filled_share
      FROM current_orders GROUP BY 1)
SELECT * FROM f WHERE filled_share < 0.95 OR filled_share > 1"""

INSIGHT_GRAIN_UNIQUENESS_SQL = """
SELECT ad_id, date_start, publisher_platform, COUNT(*) AS rows FROM meta_insights GROUP BY ALL HAVING COUNT(*) > 1"""

ORDER_FRESHNESS_SQL = "WITH" + CURRENT_ORDERS + """
SELECT source_name, MAX(created_at) AS newest_created_at FROM current_orders GROUP BY 1
HAVING MAX(created_at) < TIMESTAMPTZ '2025-12-31 00:00:00+00'"""

PRODUCT_RELATIONSHIPS_SQL = "WITH" + CURRENT_ORDERS + """
SELECT id AS order_id, product_id FROM current_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = o.product_id)"""

INVENTORY_RANGE_CHECK_SQL = """WITH r AS (
  SELECT level_id, product_id, location_id, valid_from,
         COALESCE(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
  FROM inventory_levels
),
n AS (
  SELECT *, lead(valid_from) OVER w AS next_valid_from, lead(1) OVER w IS NULL AS is_last
  FROM r WINDOW w AS (PARTITION BY product_id, location_id ORDER BY valid_from, valid_to, level_id)
)
SELECT level_id, product_id, location_id, valid_from, valid_to, next_valid_from, valid_from < valid_to AS lower_ok,
       is_last OR valid_to = next_valid_from AS adjacent_ok
FROM n WHERE NOT (valid_from < valid_to) OR NOT (is_last OR valid_to = next_valid_from)"""

ORDER_NUMBER_GAPS_SQL = "WITH" + CURRENT_ORDERS + """,
s AS (SELECT id AS order_id, order_number, lag(order_number) OVER (ORDER BY order_number, id) AS previous_order_number
      FROM current_orders)
SELECT * FROM s WHERE previous_order_number IS NOT NULL AND order_number <> previous_order_number + 1"""

PURCHASES = """
purchases AS (SELECT * FROM cart_events WHERE lower(trim(event_type)) = 'purchase')"""

PURCHASE_ROWCOUNT_CHECK_SQL = "WITH" + CURRENT_ORDERS + "," + PURCHASES + """,
a AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day, COUNT(*) AS rows_a FROM current_orders WHERE source_name = 'web'
      GROUP BY 1),
b AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS date_day, COUNT(DISTINCT order_id) AS rows_b FROM purchases
      WHERE order_id IS NOT NULL GROUP BY 1),
j AS (SELECT COALESCE(a.date_day, b.date_day) AS date_day, COALESCE(rows_a, 0) AS rows_a, COALESCE(rows_b, 0) AS rows_b
      FROM a FULL OUTER JOIN b ON a.date_day = b.date_day)
SELECT date_day, rows_a, rows_b, abs(rows_a - rows_b) AS difference FROM j WHERE rows_a <> rows_b"""

PURCHASE_ORDER_CARDINALITY_SQL = "WITH" + CURRENT_ORDERS + "," + PURCHASES + """,
a AS (SELECT order_id, COUNT(DISTINCT event_id) AS occurrences FROM purchases WHERE order_id IS NOT NULL GROUP BY 1),
b AS (SELECT id AS order_id, COUNT(*) AS occurrences FROM current_orders WHERE source_name = 'web' GROUP BY 1)
(SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))"""

AGGREGATE_SHRINK_CHECK_SQL = "WITH" + KPIS + """,
c AS (SELECT (SELECT COUNT(*) FROM kpis) AS rows_a, (SELECT COUNT(*) FROM staged) AS rows_b)
SELECT rows_a, rows_b, CASE WHEN rows_a >= rows_b THEN rows_a - rows_b + 1 ELSE 0 END AS failures FROM c"""

DAILY_CUSTOMERS_EQUALITY_SQL = "WITH" + KPIS + """,
a AS (SELECT date_day, total_customers FROM daily_sales),
b AS (SELECT order_date AS date_day, COUNT(DISTINCT customer_id) AS total_customers FROM staged GROUP BY 1)
(SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))"""

MARGIN_LOGIC_CHECK_SQL = "WITH" + KPIS + """
SELECT date_day, total_net_sales, contribution_margin FROM kpis WHERE total_net_sales <= 0 AND contribution_margin > 0"""


def _suite_sql() -> str:
    parts = []

    def add(name: str, expr: str):
        parts.append(f"SELECT '{name}' AS check_name, CAST(({expr}) AS BIGINT) AS failures")

    def uq(t: str, c: str):
        add(f"unique_{t}_{c}", f"SELECT COUNT(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")

    def nn(t: str, c: str):
        add(f"not_null_{t}_{c}", f"SELECT COUNT(*) FROM {t} WHERE {c} IS NULL")

    def neg(t: str, c: str):
        add(f"not_negative_{t}_{c}", f"SELECT COUNT(*) FROM {t} WHERE {c} < 0")

    uq("staged_orders", "order_id")
    for c in ("order_id", "customer_id", "order_date"):
        nn("staged_orders", c)
    for c in ("net_sales", "cogs"):
        neg("staged_orders", c)
    nn("staged_meta_ads", "date_day")
    nn("staged_meta_ads", "publisher_platform")
    neg("staged_meta_ads", "spend")
    add("accepted_values_staged_meta_ads_publisher_platform",
        "SELECT COUNT(DISTINCT publisher_platform) FROM staged_meta_ads "
        "WHERE publisher_platform NOT IN ('facebook', 'instagram')")
    nn("staged_tiktok_ads", "date_day")
    neg("staged_tiktok_ads", "spend")
    nn("daily_product_orders", "date_day")
    uq("daily_ad_spend", "date_day")
    nn("daily_ad_spend", "date_day")
    for c in ("total_ad_spend", "facebook_spend", "instagram_spend", "tiktok_spend"):
        neg("daily_ad_spend", c)
    uq("daily_kpis", "date_day")
    nn("daily_kpis", "date_day")
    for c in ("total_net_sales", "total_ad_spend", "facebook_spend", "instagram_spend", "tiktok_spend",
              "mer_total_paid_ads", "mer_facebook", "mer_instagram", "nc_cpa", "ltv_cac_ratio"):
        neg("daily_kpis", c)
    add("assert_contribution_margin_logic",
        "SELECT COUNT(*) FROM daily_kpis WHERE total_net_sales <= 0 AND contribution_margin > 0")
    body = "\nUNION ALL\n".join(parts)
    return "WITH" + KPIS + """,
staged_orders AS (SELECT * FROM staged),
staged_meta_ads AS (SELECT CAST(date_start AS DATE) AS date_day, publisher_platform, spend FROM current_meta),
staged_tiktok_ads AS (SELECT * FROM tiktok_spend),
daily_product_orders AS (SELECT * FROM product_orders),
daily_ad_spend AS (SELECT * FROM ad_spend),
daily_kpis AS (SELECT * FROM kpis),
suite AS (""" + body + """)
SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM suite"""


KPI_QUALITY_SUITE_SQL = _suite_sql()

STATEMENTS.update({
    "refund_rate_daily": REFUND_RATE_DAILY_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "first_order_cohorts": FIRST_ORDER_COHORTS_SQL,
    "new_vs_returning_measured": NEW_VS_RETURNING_MEASURED_SQL,
    "customers_blank_to_null": CUSTOMERS_BLANK_TO_NULL_SQL,
    "order_line_items": ORDER_LINE_ITEMS_SQL,
    "daily_status_pivot": DAILY_STATUS_PIVOT_SQL,
    "order_value_histogram": ORDER_VALUE_HISTOGRAM_SQL,
    "shipping_distance": SHIPPING_DISTANCE_SQL,
    "referrer_hosts": REFERRER_HOSTS_SQL,
    "landing_paths": LANDING_PATHS_SQL,
    "utm_campaign_revenue": UTM_CAMPAIGN_REVENUE_SQL,
    "cart_abandon_rate_daily": CART_ABANDON_RATE_DAILY_SQL,
    "cart_funnel_daily": CART_FUNNEL_DAILY_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "velocity_alerts": VELOCITY_ALERTS_SQL,
    "stock_cover": STOCK_COVER_SQL,
    "daily_health": DAILY_HEALTH_SQL,
    "target_attainment_daily": TARGET_ATTAINMENT_DAILY_SQL,
    "health_check_latest": HEALTH_CHECK_LATEST_SQL,
    "metric_trend": METRIC_TREND_SQL,
    "period_totals": PERIOD_TOTALS_SQL,
    "channel_health": CHANNEL_HEALTH_SQL,
    "funnel_totals": FUNNEL_TOTALS_SQL,
    "funnel_steps": FUNNEL_STEPS_SQL,
    "platform_comparison": PLATFORM_COMPARISON_SQL,
    "product_profit_ranking": PRODUCT_PROFIT_RANKING_SQL,
    "monthly_rollup": MONTHLY_ROLLUP_SQL,
    "monthly_pnl": MONTHLY_PNL_SQL,
    "monthly_unit_economics": MONTHLY_UNIT_ECONOMICS_SQL,
    "daily_kpis_long": DAILY_KPIS_LONG_SQL,
    "daily_kpis_gap_filled": DAILY_KPIS_GAP_FILLED_SQL,
    "ad_efficiency_by_ad": AD_EFFICIENCY_BY_AD_SQL,
    "ad_efficiency_by_campaign": AD_EFFICIENCY_BY_CAMPAIGN_SQL,
    "campaign_spend_daily": CAMPAIGN_SPEND_DAILY_SQL,
    "latest_ad_versions": LATEST_AD_VERSIONS_SQL,
    "ad_hierarchy": AD_HIERARCHY_SQL,
    "meta_action_metrics": META_ACTION_METRICS_SQL,
    "ad_targeting_rows": AD_TARGETING_ROWS_SQL,
    "insight_surrogate_keys": INSIGHT_SURROGATE_KEYS_SQL,
    "publisher_platform_values": PUBLISHER_PLATFORM_VALUES_SQL,
    "meta_insights_merge": META_INSIGHTS_MERGE_SQL,
    "tiktok_reports_merge": TIKTOK_REPORTS_MERGE_SQL,
    "ad_catalog_union": AD_CATALOG_UNION_SQL,
    "order_total_check": ORDER_TOTAL_CHECK_SQL,
    "discount_range_check": DISCOUNT_RANGE_CHECK_SQL,
    "denied_event_types": DENIED_EVENT_TYPES_SQL,
    "product_title_not_blank": PRODUCT_TITLE_NOT_BLANK_SQL,
    "daily_email_presence": DAILY_EMAIL_PRESENCE_SQL,
    "ad_spend_not_constant": AD_SPEND_NOT_CONSTANT_SQL,
    "customer_id_fill_rate": CUSTOMER_ID_FILL_RATE_SQL,
    "insight_grain_uniqueness": INSIGHT_GRAIN_UNIQUENESS_SQL,
    "order_freshness": ORDER_FRESHNESS_SQL,
    "product_relationships": PRODUCT_RELATIONSHIPS_SQL,
    "inventory_range_check": INVENTORY_RANGE_CHECK_SQL,
    "order_number_gaps": ORDER_NUMBER_GAPS_SQL,
    "purchase_rowcount_check": PURCHASE_ROWCOUNT_CHECK_SQL,
    "purchase_order_cardinality": PURCHASE_ORDER_CARDINALITY_SQL,
    "aggregate_shrink_check": AGGREGATE_SHRINK_CHECK_SQL,
    "daily_customers_equality": DAILY_CUSTOMERS_EQUALITY_SQL,
    "margin_logic_check": MARGIN_LOGIC_CHECK_SQL,
    "kpi_quality_suite": KPI_QUALITY_SUITE_SQL,
})

# Measured views added beyond the dashboard pages ----------------------------------------

AD_EFFICIENCY_BY_ADGROUP_SQL = _efficiency_sql("group_id")

DAILY_CHANNEL_SALES_SQL = "WITH" + STAGED_ORDERS + """
SELECT order_date AS date_day,
       COALESCE(lower(NULLIF(regexp_extract(landing_site, '[?&]utm_source=([^&]*)', 1), '')),
                CASE WHEN referring_site IS NOT NULL AND referring_site <> '' THEN 'referral' END, 'direct') AS channel,
       COUNT(*) AS orders, CAST(SUM(net_sales) AS DOUBLE) AS net_sales
FROM staged GROUP BY 1, 2"""

COHORT_LTV_SQL = "WITH" + COHORTS + """,
sized AS (SELECT cohort_month, active_customers AS cohort_size FROM cohorts WHERE months_since = 0)
SELECT cohort_month, months_since, cohort_size,
       SUM(COALESCE(net_sales, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_net_sales,
       SUM(COALESCE(net_sales, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
         AS ltv_per_customer
FROM cohorts LEFT JOIN sized USING (cohort_month)"""

CART_TO_ORDER_LATENCY_SQL = "WITH" + CURRENT_ORDERS + """,
starts AS (SELECT cart_token, MIN(event_time) AS cart_started_at FROM cart_events GROUP BY 1),
bought AS (
  SELECT cart_token, MIN(event_time) AS purchased_at, arg_min(order_id, (event_time, event_id)) AS order_id
  FROM cart_events WHERE lower(trim(event_type)) = 'purchase' GROUP BY 1
)
SELECT s.cart_token, b.order_id, s.cart_started_at, b.purchased_at, o.created_at AS order_created_at,
       (epoch_us(b.purchased_at) - epoch_us(s.cart_started_at)) / 60000000.0 AS minutes_to_purchase,
       (epoch_us(o.created_at) - epoch_us(s.cart_started_at)) / 60000000.0 AS minutes_to_order
FROM starts s JOIN bought b USING (cart_token) LEFT JOIN current_orders o ON o.id = b.order_id"""

STATEMENTS.update({
    "ad_efficiency_by_adgroup": AD_EFFICIENCY_BY_ADGROUP_SQL,
    "daily_channel_sales": DAILY_CHANNEL_SALES_SQL,
    "cohort_ltv": COHORT_LTV_SQL,
    "cart_to_order_latency": CART_TO_ORDER_LATENCY_SQL,
})

REFUND_AMOUNTS_DAILY_SQL = """WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, updated_at, loaded_at, financial_status, TRY_CAST(total_discounts AS DECIMAL(18,4)) AS discounts,
           row_number() OVER (PARTITION BY id, updated_at ORDER BY loaded_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1 AND discounts IS NOT NULL
),
r AS (
  SELECT *, discounts - lag(discounts) OVER (PARTITION BY id ORDER BY updated_at) AS rise FROM v
)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS date_day, COUNT(*) AS refunds,
       CAST(SUM(rise) AS DOUBLE) AS refunded_amount
FROM r WHERE financial_status IN ('refunded', 'partially_refunded') AND rise > 0 GROUP BY 1"""

AD_SPEND_PACING_SQL = "WITH" + REPORT_ROWS + """,
latest_sets AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM meta_adsets) WHERE rn = 1
),
latest_groups AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS rn
                              FROM tiktok_adgroups) WHERE rn = 1
),
budgets AS (
  SELECT 'meta' AS platform, id AS group_id, TRY_CAST(daily_budget AS DOUBLE) / 100.0 AS daily_budget FROM latest_sets
  UNION ALL
  SELECT 'tiktok', id, budget FROM latest_groups
),
spend AS (SELECT platform, group_id, date_day, SUM(spend) AS spend FROM report_rows GROUP BY ALL)
SELECT s.platform, s.group_id, s.date_day, s.spend, b.daily_budget,
       CASE WHEN b.daily_budget = 0 THEN NULL ELSE s.spend / b.daily_budget END AS pacing
FROM spend s LEFT JOIN budgets b ON b.platform = s.platform AND b.group_id = s.group_id"""

STATEMENTS.update({
    "refund_amounts_daily": REFUND_AMOUNTS_DAILY_SQL,
    "ad_spend_pacing": AD_SPEND_PACING_SQL,
})

REFUND_RATE_BY_PRODUCT_SQL = "WITH" + STAGED_ORDERS + """,
before AS (
  SELECT id, TRY_CAST(total_discounts AS DECIMAL(18,4)) AS discounts FROM shop_orders
  WHERE financial_status NOT IN ('refunded', 'partially_refunded')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
o AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_date, product_id,
         financial_status IN ('refunded', 'partially_refunded') AS refunded,
         GREATEST(COALESCE(s.total_discounts - b.discounts, 0), 0) AS rise
  FROM staged s LEFT JOIN before b ON b.id = s.order_id
)
SELECT month_date, product_id, COUNT(*) AS orders, COUNT(*) FILTER (refunded) AS refunded_orders,
       COUNT(*) FILTER (refunded) / COUNT(*) AS refund_rate,
       CAST(COALESCE(SUM(rise) FILTER (refunded), 0) AS DOUBLE) AS refunded_amount
FROM o GROUP BY 1, 2"""

REPEAT_PURCHASE_INTERVAL_SQL = "WITH" + STAGED_ORDERS + """,
gaps AS (
  SELECT customer_id, MIN(order_date) OVER (PARTITION BY customer_id) AS first_day,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS days
  FROM staged WHERE customer_id IS NOT NULL
),
c AS (SELECT customer_id, first_day, COUNT(days) AS n, SUM(days) AS total, AVG(days) AS mean FROM gaps GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort_month, COUNT(*) AS customers,
       COUNT(*) FILTER (n > 0) AS repeat_customers, CAST(SUM(n) AS BIGINT) AS intervals,
       CASE WHEN SUM(n) > 0 THEN SUM(total) / SUM(n) END AS mean_days, median(mean) AS median_customer_days
FROM c GROUP BY 1"""

CUSTOMERS_BY_ORDER_VALUE_SQL = "WITH" + STAGED_ORDERS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_date, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT customer_id) FILTER (net_sales >= 50) AS customers_50,
       COUNT(DISTINCT customer_id) FILTER (net_sales >= 100) AS customers_100,
       COUNT(DISTINCT customer_id) FILTER (net_sales >= 250) AS customers_250,
       COUNT(DISTINCT customer_id) FILTER (net_sales >= 500) AS customers_500
FROM staged WHERE customer_id IS NOT NULL GROUP BY 1"""

HOURLY_SALES_SQL = "WITH" + STAGED_ORDERS + "," + CARTS + """,
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', MIN(created_at)), date_trunc('hour', MAX(created_at)), INTERVAL 1 HOUR)) AS hour_start
  FROM staged
),
o AS (SELECT date_trunc('hour', created_at) AS hour_start, COUNT(*) AS orders, SUM(net_sales) AS net_sales FROM staged GROUP BY 1),
c AS (SELECT date_trunc('hour', first_event_time) AS hour_start, COUNT(*) AS carts FROM carts GROUP BY 1)
SELECT hour_start, COALESCE(orders, 0) AS orders, CAST(COALESCE(net_sales, 0) AS DOUBLE) AS net_sales, COALESCE(carts, 0) AS carts
FROM hours LEFT JOIN o USING (hour_start) LEFT JOIN c USING (hour_start)"""

PNL_LATEST_MONTH_SQL = "WITH" + ROLLUP + ", pnl AS (" + MONTHLY_PNL_SQL + """)
SELECT month_date, gross_sales, returns_val, net_sales, cogs_val, ad_spend, shipping_val,
       contribution_margin_val, fixed_opex_val, net_profit_val
FROM rollup JOIN pnl USING (month_date) ORDER BY month_date DESC LIMIT 1"""

ACTIVE_ADS_NOT_REPORTING_SQL = "WITH versions AS (" + LATEST_AD_VERSIONS_SQL + """),
days AS (
  SELECT 'meta' AS platform, ad_id, CAST(date_start AS DATE) AS day FROM meta_insights
  UNION ALL
  SELECT 'tiktok', ad_id, CAST(substr(stat_time_day, 1, 10) AS DATE) FROM tiktok_reports
)
SELECT platform, ad_id, MAX(day) AS most_recent, DATE '2025-12-31' AS threshold
FROM days JOIN versions USING (platform, ad_id)
WHERE status IN ('ACTIVE', 'AD_STATUS_ENABLE') GROUP BY 1, 2 HAVING MAX(day) < DATE '2025-12-31'"""

STATEMENTS.update({
    "refund_rate_by_product": REFUND_RATE_BY_PRODUCT_SQL,
    "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL_SQL,
    "customers_by_order_value": CUSTOMERS_BY_ORDER_VALUE_SQL,
    "hourly_sales": HOURLY_SALES_SQL,
    "pnl_latest_month": PNL_LATEST_MONTH_SQL,
    "active_ads_not_reporting": ACTIVE_ADS_NOT_REPORTING_SQL,
})

# Costs, baskets, past states and rankings ------------------------------------------------

DAILY_PROFIT_MEASURED_SQL = "WITH" + KPIS + """,
items AS (
  SELECT row_number() OVER () AS item, created_at, x.product_id AS product_id, COALESCE(x.quantity, 0) AS quantity,
         COALESCE(TRY_CAST(x.price AS DECIMAL(18,4)), 0) AS price
  FROM (SELECT created_at, unnest(line_items) AS x FROM current_orders)
),
matched AS (
  SELECT item, TRY_CAST(c.unit_cost AS DECIMAL(18,4)) AS cost,
         row_number() OVER (PARTITION BY item ORDER BY c.valid_from DESC, c.cost_id DESC) AS rn
  FROM items i JOIN product_costs c ON c.product_id = i.product_id AND TRY_CAST(c.unit_cost AS DECIMAL(18,4)) IS NOT NULL
   AND c.valid_from <= i.created_at AND (c.valid_to IS NULL OR i.created_at < c.valid_to)
),
costs AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date_day,
         SUM(CASE WHEN cost IS NULL THEN 0.5 * quantity * price ELSE quantity * cost END) AS cogs,
         SUM(CASE WHEN cost IS NULL THEN 0.5 * quantity * price ELSE 0 END) AS assumed_cogs
  FROM items LEFT JOIN (SELECT item, cost FROM matched WHERE rn = 1) USING (item) GROUP BY 1
)
SELECT k.date_day, k.total_net_sales AS net_sales, CAST(COALESCE(c.cogs, 0) AS DOUBLE) AS cogs,
       CAST(COALESCE(c.assumed_cogs, 0) AS DOUBLE) AS assumed_cogs, k.total_ad_spend AS ad_spend,
       k.total_net_sales - COALESCE(c.cogs, 0) - COALESCE(s.total_shipping_cost, 0) - COALESCE(s.total_transaction_fee, 0)
         - k.total_ad_spend AS contribution_margin
FROM kpis k LEFT JOIN costs c USING (date_day) LEFT JOIN daily_sales s USING (date_day)"""

PRODUCT_PAIRS_SQL = "WITH" + CURRENT_ORDERS + """,
held AS (
  SELECT DISTINCT id, x.product_id AS product FROM (SELECT id, unnest(line_items) AS x FROM current_orders)
  WHERE x.product_id IS NOT NULL
),
n AS (SELECT product, COUNT(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.id = b.id AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT id) FROM held) / (a.orders * b.orders) AS lift
FROM pairs JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b"""

_KNOWN_TABLES = ", ".join(
    f"{name} AS (SELECT * FROM main.{name} WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"
    for name in ("shop_orders", "meta_insights", "tiktok_reports"))

KPI_RESTATEMENTS_SQL = f"""WITH known AS (WITH {_KNOWN_TABLES}, {KPIS} SELECT * FROM kpis),
now AS (WITH {KPIS} SELECT * FROM kpis)
SELECT k.date_day, k.total_net_sales AS net_sales_known, COALESCE(n.total_net_sales, 0) AS net_sales_now,
       k.total_ad_spend AS ad_spend_known, COALESCE(n.total_ad_spend, 0) AS ad_spend_now,
       COALESCE(n.contribution_margin, 0) - k.contribution_margin AS margin_change
FROM known k LEFT JOIN now n USING (date_day)
WHERE abs(k.total_net_sales - COALESCE(n.total_net_sales, 0)) >= 0.005
   OR abs(k.total_ad_spend - COALESCE(n.total_ad_spend, 0)) >= 0.005"""

ORDER_HISTORY_SQL = """WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY loaded_at DESC) AS rn FROM shop_orders) WHERE rn = 1
)
SELECT id AS order_id, timezone('UTC', updated_at) AS valid_from,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at)) AS valid_to, financial_status, fulfillment_status,
       CAST(TRY_CAST(total_price AS DECIMAL(18,4)) - TRY_CAST(total_discounts AS DECIMAL(18,4)) AS DOUBLE) AS net_sales
FROM versions"""

OBJECTIVE_EFFICIENCY_MONTHLY_SQL = "WITH" + REPORT_ROWS + f""",
campaigns AS (
  SELECT platform, id AS campaign_id, NULLIF(upper(trim(objective, ' ')), '') AS objective FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, id ORDER BY loaded_at DESC) AS rn FROM (
      SELECT 'meta' AS platform, id, objective, loaded_at FROM meta_campaigns
      UNION ALL SELECT 'tiktok', id, objective, loaded_at FROM tiktok_campaigns)) WHERE rn = 1
),
sums AS (
  SELECT CAST(date_trunc('month', date_day) AS DATE) AS month_date, platform, objective,
         COUNT(DISTINCT campaign_id) AS campaigns, SUM(spend) AS spend, CAST(SUM(clicks) AS BIGINT) AS clicks,
         CAST(SUM(conversions) AS BIGINT) AS conversions, SUM(conversion_value) AS conversion_value
  FROM report_rows LEFT JOIN campaigns USING (platform, campaign_id) GROUP BY 1, 2, 3
)
SELECT *, {_div0('spend', 'conversions')} AS cost_per_conversion, {_div0('conversion_value', 'spend')} AS roas FROM sums"""

PRODUCT_RISK_RANKINGS_SQL = f"""WITH profits AS ({PRODUCT_PROFIT_RANKING_SQL}), cover AS ({STOCK_COVER_SQL}),
rows AS (
  SELECT 'profit' AS measure, product_id, profit AS value, COALESCE(profit <= 0, false) AS at_risk FROM profits
  UNION ALL SELECT 'days_left', product_id, days_left, COALESCE(days_left <= 5, false) FROM cover
)
SELECT measure, product_id, value, at_risk,
       CAST(rank() OVER (PARTITION BY measure ORDER BY round(value, 6) DESC NULLS LAST) AS INTEGER) AS position
FROM rows"""

AD_CAMPAIGNS_LOAD_SQL = """SELECT 'meta' AS platform, id, name, status, objective, timezone('UTC', created_time) AS created_time,
       timezone('UTC', start_time) AS start_time, timezone('UTC', stop_time) AS stop_time,
       timezone('UTC', updated_time) AS updated_time, account_id, timezone('UTC', loaded_at) AS loaded_at FROM meta_campaigns
UNION ALL
SELECT 'tiktok', id, name, status, objective, timezone('UTC', created_time), NULL, NULL,
       timezone('UTC', updated_time), advertiser_id, timezone('UTC', loaded_at) FROM tiktok_campaigns"""

STATEMENTS.update({
    "daily_profit_measured": DAILY_PROFIT_MEASURED_SQL,
    "product_pairs": PRODUCT_PAIRS_SQL,
    "kpi_restatements": KPI_RESTATEMENTS_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "objective_efficiency_monthly": OBJECTIVE_EFFICIENCY_MONTHLY_SQL,
    "product_risk_rankings": PRODUCT_RISK_RANKINGS_SQL,
    "ad_campaigns_load": AD_CAMPAIGNS_LOAD_SQL,
})

_LANDED = " UNION ALL ".join(
    f"SELECT '{name}' AS t, {key} AS k, CAST(timezone('UTC', loaded_at) AS DATE) AS d FROM {name}"
    for name, key in {
        **dict.fromkeys(("shop_orders", "shop_customers", "shop_products", "meta_campaigns", "meta_adsets", "meta_ads",
                         "tiktok_campaigns", "tiktok_adgroups", "tiktok_ads"), "to_json([id])"),
        "meta_insights": "to_json([ad_id, CAST(date_start AS VARCHAR), publisher_platform])",
        "tiktok_reports": "to_json([ad_id, CAST(stat_time_day AS VARCHAR)])",
    }.items())
LOAD_AUDIT_SQL = f"""WITH landed AS ({_LANDED}),
days AS (
  SELECT t, CAST(unnest(generate_series(MIN(d), (SELECT MAX(d) FROM landed), INTERVAL 1 DAY)) AS DATE) AS d FROM landed GROUP BY t),
keys AS (SELECT t, k, d, d = MIN(d) OVER (PARTITION BY t, k) AS is_new FROM (SELECT DISTINCT * FROM landed)),
counts AS (
  SELECT t, d, (SELECT COUNT(*) FROM landed l WHERE l.t = days.t AND l.d = days.d) AS n,
         (SELECT COUNT(*) FROM keys k WHERE k.t = days.t AND k.d = days.d AND is_new) AS new_keys,
         (SELECT COUNT(*) FROM keys k WHERE k.t = days.t AND k.d = days.d AND NOT is_new) AS known_keys
  FROM days),
usual AS (SELECT *, median(n) OVER (PARTITION BY t ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_rows FROM counts)
SELECT t AS table_name, d AS load_date, n AS landed_rows, new_keys, known_keys, usual_rows, COALESCE(n < usual_rows / 2, false) AS too_small
FROM usual"""

STOCKOUT_LOSSES_SQL = "WITH" + VELOCITY + """,
empty AS (SELECT product_id, d, d - CAST(row_number() OVER (PARTITION BY product_id ORDER BY d) AS INTEGER) AS run FROM stock WHERE stock <= 0),
outs AS (SELECT product_id, MIN(d) AS first_day, MAX(d) AS last_day, COUNT(*) AS days FROM empty GROUP BY product_id, run),
units AS (
  SELECT *, CAST(COALESCE((SELECT SUM(q) FROM sold s WHERE s.product_id = outs.product_id AND od BETWEEN first_day AND last_day), 0) AS BIGINT) AS units_sold,
         COALESCE((SELECT SUM(q) FROM sold s WHERE s.product_id = outs.product_id AND od BETWEEN first_day - 30 AND first_day - 1), 0) AS before
  FROM outs),
prices AS (
  SELECT id AS product_id, TRY_CAST(price AS DOUBLE) AS price FROM shop_products
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC) = 1)
SELECT product_id, first_day, last_day, days, units_sold, GREATEST(days * before / 30.0 - units_sold, 0) AS lost_units,
       GREATEST(days * before / 30.0 - units_sold, 0) * price AS lost_sales
FROM units LEFT JOIN prices USING (product_id)"""

AD_CHANNEL_RETURNS_SQL = "WITH" + REPORT_ROWS + "," + RANKED_ORDERS + f""",
rows AS (
  SELECT date_day AS d, CASE WHEN platform = 'tiktok' THEN 'TikTok Ads' WHEN lower(publisher_platform) = 'facebook' THEN 'FB Ads'
         WHEN lower(publisher_platform) = 'instagram' THEN 'Instagram Ads' ELSE 'Other Meta' END AS channel,
         spend, conversions, conversion_value, 0 AS orders, 0 AS net_sales, 0 AS firsts
  FROM report_rows
  UNION ALL
  SELECT order_date, CASE WHEN tag IN ('fb', 'facebook') THEN 'FB Ads' WHEN tag IN ('ig', 'instagram') THEN 'Instagram Ads' ELSE 'TikTok Ads' END,
         0, 0, 0, 1, net_sales, CASE WHEN customer_order_rank = 1 THEN 1 ELSE 0 END
  FROM (SELECT *, lower(regexp_extract(landing_site, '[?&]utm_source=([^&]*)', 1)) AS tag FROM ranked)
  WHERE tag IN ('fb', 'facebook', 'ig', 'instagram', 'tiktok')
),
sums AS (
  SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, channel, COALESCE(SUM(spend), 0) AS spend,
         CAST(COALESCE(SUM(conversions), 0) AS BIGINT) AS claimed_orders, COALESCE(SUM(conversion_value), 0) AS claimed_sales,
         CAST(SUM(orders) AS BIGINT) AS orders, CAST(COALESCE(SUM(net_sales), 0) AS DOUBLE) AS net_sales, CAST(SUM(firsts) AS BIGINT) AS first_time_orders
  FROM rows GROUP BY 1, 2
)
SELECT *, {_div0('claimed_sales', 'spend')} AS claimed_roas, {_div0('net_sales', 'spend')} AS roas, {_div0('spend', 'first_time_orders')} AS nc_cpa
FROM sums"""

STATEMENTS.update({
    "load_audit": LOAD_AUDIT_SQL,
    "stockout_losses": STOCKOUT_LOSSES_SQL,
    "ad_channel_returns": AD_CHANNEL_RETURNS_SQL,
})
