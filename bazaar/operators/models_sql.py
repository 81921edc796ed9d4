"""Independent SQL statements of the staged and modelled tables.

Each constant is a stand-alone SELECT over the landed tables registered as
views under their own names.  Tests run them on DuckDB and compare the result
with the DataFrame operators; they restate the rules in plain SQL and share
no code with the operators.
"""

from __future__ import annotations

from bazaar.schemas import RAW_SCHEMAS


def _latest(table: str, keys: str) -> str:
    # Keep the row that sorts last by all columns (nulls first) per key.
    order = ", ".join(f"{f.name} DESC NULLS LAST" for f in RAW_SCHEMAS[table].fields)
    first_key = keys.split(",")[0].strip()
    return (
        f"(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {order}) AS rn_ FROM {table} "
        f"WHERE {first_key} IS NOT NULL) WHERE rn_ = 1)"
    )


def half_up(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero; num and den exact numbers.

    Both sides are scaled to integers (they carry at most six decimals) so the
    division is an exact integer division.
    """
    scale = 10 ** places
    n = f"CAST(abs({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(abs({den}) * 1000000 AS HUGEINT)"
    core = f"((2 * {n} * {scale} + {d}) // (2 * {d}))"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{core} ELSE {core} END)"
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
            f"ELSE CAST({signed} AS DECIMAL(38,0)) / {scale} END)")


STAGED_CTES = f"""
stg_orders AS (
  SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
         order_purchase_timestamp AS ordered_at, order_approved_at AS approved_at,
         order_delivered_carrier_date AS shipped_at, order_delivered_customer_date AS delivered_at,
         order_estimated_delivery_date AS estimated_delivery_at,
         coalesce(lower(trim(order_status)) = 'delivered', false) AS is_delivered,
         coalesce(lower(trim(order_status)) = 'canceled', false) AS is_canceled
  FROM {_latest('shop_orders', 'order_id')}
),
stg_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
  FROM {_latest('shop_customers', 'customer_id')}
),
stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         CAST(price + freight_value AS DECIMAL(11,2)) AS item_total
  FROM {_latest('order_lines', 'order_id, order_item_id')}
),
stg_order_payments AS (
  SELECT order_id, payment_sequential, lower(trim(payment_type)) AS payment_type,
         payment_installments, payment_value
  FROM {_latest('order_payments', 'order_id, payment_sequential')}
),
translation_ AS (
  SELECT lower(trim(product_category_name)) AS k, min(trim(product_category_name_english)) AS en
  FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY 1
),
stg_products AS (
  SELECT p.product_id, lower(trim(p.product_category_name)) AS product_category_name,
         CASE WHEN p.product_category_name IS NULL THEN NULL
              ELSE coalesce(t.en, lower(trim(p.product_category_name))) END AS category_english,
         p.product_name_length, p.product_description_length, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM {_latest('products', 'product_id')} p
  LEFT JOIN translation_ t ON t.k = lower(trim(p.product_category_name))
),
stg_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city)) AS seller_city,
         upper(trim(seller_state)) AS seller_state
  FROM {_latest('sellers', 'seller_id')}
)"""

MODEL_CTES = STAGED_CTES + f""",
ranked_items_ AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY price DESC NULLS LAST, order_item_id) AS rank_
  FROM stg_order_items
),
order_item_rollup AS (
  SELECT i.order_id, count(*) AS total_items,
         CAST(sum(coalesce(i.price, 0)) AS DECIMAL(18,2)) AS total_price,
         CAST(sum(coalesce(i.freight_value, 0)) AS DECIMAL(18,2)) AS total_freight,
         max(CASE WHEN i.rank_ = 1 THEN p.category_english END) AS primary_category
  FROM ranked_items_ i LEFT JOIN stg_products p ON i.rank_ = 1 AND p.product_id = i.product_id
  GROUP BY i.order_id
),
order_facts AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.ordered_at,
         coalesce(r.total_items, 0) AS total_items,
         coalesce(r.total_price, 0)::DECIMAL(18,2) AS total_price,
         coalesce(r.total_freight, 0)::DECIMAL(18,2) AS total_freight,
         (coalesce(r.total_price, 0) + coalesce(r.total_freight, 0))::DECIMAL(18,2) AS total_order_value,
         r.primary_category,
         CAST({half_up('100 * coalesce(r.total_freight, 0)', '(coalesce(r.total_price, 0) + coalesce(r.total_freight, 0))', 2)}
              AS DECIMAL(9,2)) AS freight_pct_of_order
  FROM stg_orders o LEFT JOIN order_item_rollup r ON r.order_id = o.order_id
),
delivery_metrics AS (
  SELECT order_id,
         CAST(date_diff('day', CAST(ordered_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS days_to_deliver,
         CAST(date_diff('day', CAST(delivered_at AS DATE), CAST(estimated_delivery_at AS DATE)) AS INTEGER) AS days_early_or_late
  FROM stg_orders
),
customer_dimension AS (
  SELECT c.customer_unique_id, count(*) AS order_count,
         CAST(sum(f.total_order_value) AS DECIMAL(18,2)) AS total_spent,
         min(f.ordered_at) AS first_order_at, max(f.ordered_at) AS last_order_at,
         CASE WHEN count(*) >= 3 THEN 'Loyal' WHEN count(*) >= 2 THEN 'Repeat' ELSE 'One Time' END
           AS customer_segment
  FROM order_facts f JOIN stg_customers c ON c.customer_id = f.customer_id
  WHERE c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id
),
ranked_payments_ AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS rank_
  FROM stg_order_payments
),
payment_dimension AS (
  SELECT order_id, count(*) AS payment_count,
         CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(18,2)) AS total_payment_value,
         max(CASE WHEN rank_ = 1 THEN payment_type END) AS primary_payment_type
  FROM ranked_payments_ GROUP BY order_id
),
rpt AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
         d.customer_segment, o.order_status, o.ordered_at, o.approved_at, o.shipped_at,
         o.delivered_at, o.estimated_delivery_at, o.is_delivered, o.is_canceled,
         m.days_to_deliver, m.days_early_or_late,
         CASE WHEN m.days_early_or_late IS NULL THEN 'Not Delivered'
              WHEN m.days_early_or_late >= 0 THEN 'On Time' ELSE 'Late' END AS delivery_status,
         CASE WHEN m.days_to_deliver IS NULL THEN 'Not Delivered'
              WHEN m.days_to_deliver <= 7 THEN 'Fast'
              WHEN m.days_to_deliver <= 14 THEN 'Normal' ELSE 'Slow' END AS delivery_speed_tier,
         f.total_items, f.total_price, f.total_freight, f.total_order_value, f.primary_category,
         p.primary_payment_type,
         coalesce(p.total_payment_value, 0)::DECIMAL(18,2) AS total_payment_value,
         f.freight_pct_of_order,
         CAST(year(o.ordered_at) AS INTEGER) AS order_year,
         CAST(month(o.ordered_at) AS INTEGER) AS order_month_num,
         CAST(dayofweek(o.ordered_at) AS INTEGER) AS order_day_of_week
  FROM stg_orders o
  JOIN order_facts f ON f.order_id = o.order_id
  JOIN delivery_metrics m ON m.order_id = o.order_id
  LEFT JOIN payment_dimension p ON p.order_id = o.order_id
  LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
  LEFT JOIN customer_dimension d ON d.customer_unique_id = c.customer_unique_id
)"""


def with_report(select: str) -> str:
    """A statement over the report CTE ``rpt`` and every model CTE."""
    return f"WITH {MODEL_CTES}\n{select}"


STAGE_ORDERS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_orders"
STAGE_CUSTOMERS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_customers"
STAGE_ORDER_ITEMS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_order_items"
STAGE_ORDER_PAYMENTS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_order_payments"
STAGE_PRODUCTS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_products"
STAGE_SELLERS_SQL = f"WITH {STAGED_CTES}\nSELECT * FROM stg_sellers"
ORDER_ITEM_ROLLUP_SQL = with_report("SELECT * FROM order_item_rollup")
ORDER_FACTS_SQL = with_report("SELECT * FROM order_facts")
DELIVERY_METRICS_SQL = with_report(
    "SELECT order_id, days_to_deliver, days_early_or_late, delivery_status, delivery_speed_tier "
    "FROM rpt"
)
ORDER_CALENDAR_SQL = with_report(
    "SELECT order_id, order_year, order_month_num, order_day_of_week FROM rpt"
)
CUSTOMER_DIMENSION_SQL = with_report("SELECT * FROM customer_dimension")
PAYMENT_DIMENSION_SQL = with_report("SELECT * FROM payment_dimension")
PRODUCT_DIMENSION_SQL = with_report("""
SELECT p.product_id, p.product_category_name, p.category_english, p.product_weight_g,
       coalesce(s.units_sold, 0) AS units_sold, coalesce(s.revenue, 0)::DECIMAL(18,2) AS revenue
FROM stg_products p LEFT JOIN (
  SELECT product_id, count(*) AS units_sold, CAST(sum(coalesce(price, 0)) AS DECIMAL(18,2)) AS revenue
  FROM stg_order_items WHERE product_id IS NOT NULL GROUP BY product_id) s
ON s.product_id = p.product_id""")
SELLER_DIMENSION_SQL = with_report("""
SELECT s.seller_id, s.seller_city, s.seller_state,
       coalesce(i.orders, 0) AS orders, coalesce(i.items, 0) AS items,
       coalesce(i.revenue, 0)::DECIMAL(18,2) AS revenue
FROM stg_sellers s LEFT JOIN (
  SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
         CAST(sum(coalesce(price, 0)) AS DECIMAL(18,2)) AS revenue
  FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id) i
ON i.seller_id = s.seller_id""")
ORDER_REPORT_SQL = with_report("SELECT * FROM rpt")
