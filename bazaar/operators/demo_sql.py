"""Independent DuckDB statements for the small shop's staging, facts and figures."""

from __future__ import annotations

DEMO_CTES = """
stg_demo_orders AS (
  SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, lower(trim(status)) AS status,
         CAST(round(amount, 2) AS DECIMAL(10,2)) AS order_amount, coalesce(status = 'completed', false) AS is_completed
  FROM demo_orders WHERE order_id IS NOT NULL
),
stg_demo_customers AS (
  SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
         lower(trim(email)) AS email, CAST(created_at AS DATE) AS customer_since
  FROM demo_customers WHERE customer_id IS NOT NULL
),
fct_orders AS (
  SELECT o.order_id, o.order_date, o.order_amount, o.status, o.is_completed,
         c.full_name AS customer_name, c.email AS customer_email, c.customer_since
  FROM stg_demo_orders o LEFT JOIN stg_demo_customers c ON c.customer_id = o.customer_id
)"""


def _demo(select: str) -> str:
    return f"WITH {DEMO_CTES}\n{select}"


STAGE_DEMO_ORDERS_SQL = _demo("SELECT * FROM stg_demo_orders")
STAGE_DEMO_CUSTOMERS_SQL = _demo("SELECT * FROM stg_demo_customers")
DEMO_ORDER_FACTS_SQL = _demo("SELECT * FROM fct_orders")
DEMO_ORDER_LISTING_SQL = _demo(
    "SELECT order_id, order_date, customer_name, status, order_amount, is_completed FROM fct_orders")
DEMO_STATUS_REVENUE_SQL = _demo(
    "SELECT status, count(*) AS count, CAST(sum(order_amount) AS DECIMAL(18,2)) AS revenue FROM fct_orders GROUP BY 1")
DEMO_DAILY_REVENUE_SQL = _demo(
    "SELECT order_date, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(18,2)) AS revenue "
    "FROM fct_orders GROUP BY 1 ORDER BY 1")
DEMO_KPIS_SQL = _demo("""
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(order_amount) FILTER (WHERE is_completed), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM fct_orders""")
DEMO_QUALITY_COUNTERS_SQL = _demo("""
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE customer_name IS NULL) AS null_customer_names,
       count(*) FILTER (WHERE order_amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'cancelled', 'pending')) AS invalid_statuses
FROM fct_orders""")
