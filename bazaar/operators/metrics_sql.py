"""Independent DuckDB statements for the metric queries over the order report.

Each constant restates one metric in plain SQL over the report CTE ``rpt``
of :mod:`bazaar.operators.models_sql`; tests compare them with the
DataFrame operators of :mod:`bazaar.operators.metrics`.
"""

from __future__ import annotations

from bazaar.operators.models_sql import MODEL_CTES, half_up, with_report

_DV = "CASE WHEN is_delivered THEN total_order_value END"
_DD = "CASE WHEN is_delivered THEN days_to_deliver END"

_KPIS = f"""count(order_id) AS total_orders,
  CAST(sum({_DV}) AS DECIMAL(18,2)) AS total_revenue,
  CAST({half_up(f'sum({_DV})', f'count({_DV})', 2)} AS DECIMAL(18,2)) AS avg_order_value,
  CAST({half_up(f'sum({_DD})', f'count({_DD})', 1)} AS DECIMAL(9,1)) AS avg_delivery_days,
  CAST({half_up('100 * count(CASE WHEN is_delivered THEN 1 END)', 'count(order_id)', 1)} AS DECIMAL(9,1)) AS delivery_rate,
  CAST({half_up("100 * count(CASE WHEN customer_segment <> 'One Time' THEN 1 END)", 'count(order_id)', 1)} AS DECIMAL(9,1)) AS retention_rate"""

BUSINESS_KPIS_SQL = with_report(f"SELECT {_KPIS} FROM rpt")

REVENUE_TREND_SQL = with_report("""
SELECT order_year, order_month_num, count(order_id) AS orders,
       CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM rpt GROUP BY 1, 2 ORDER BY 1, 2""")

SEGMENT_BREAKDOWN_SQL = with_report("""
SELECT customer_segment, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM rpt WHERE customer_segment IS NOT NULL GROUP BY 1 ORDER BY orders DESC, customer_segment""")

_STATES = f"""
SELECT customer_state, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       CAST({half_up(f'sum({_DD})', f'count({_DD})', 1)} AS DECIMAL(9,1)) AS avg_delivery
FROM rpt WHERE customer_state IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, customer_state LIMIT 10"""
TOP_STATES_SQL = with_report(_STATES)

DELIVERY_BREAKDOWN_SQL = with_report("""
SELECT delivery_speed_tier, count(order_id) AS orders FROM rpt
WHERE delivery_speed_tier IS NOT NULL GROUP BY 1 ORDER BY orders DESC, delivery_speed_tier""")

PAYMENT_BREAKDOWN_SQL = with_report("""
SELECT primary_payment_type, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM rpt WHERE primary_payment_type IS NOT NULL GROUP BY 1 ORDER BY orders DESC, primary_payment_type""")

_CATEGORIES = f"""
SELECT primary_category, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       CAST({half_up('sum(total_order_value)', 'count(total_order_value)', 2)} AS DECIMAL(18,2)) AS avg_order_value
FROM rpt WHERE primary_category IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, primary_category LIMIT 12"""
TOP_CATEGORIES_SQL = with_report(_CATEGORIES)

ORDERS_BY_WEEKDAY_SQL = with_report("""
SELECT order_day_of_week, count(order_id) AS orders FROM rpt GROUP BY 1 ORDER BY 1""")

PAYMENT_SHARE_SQL = with_report(f"""
SELECT primary_payment_type, orders,
       CAST({half_up('100 * orders', 'sum(orders) OVER ()', 0)} AS INTEGER) AS share_pct
FROM (SELECT primary_payment_type, count(order_id) AS orders
      FROM rpt WHERE primary_payment_type IS NOT NULL GROUP BY 1) b""")

SEGMENT_SHARE_OF_LEADER_SQL = with_report(f"""
SELECT customer_segment, orders,
       CAST({half_up('100 * orders', 'max(orders) OVER ()', 0)} AS INTEGER) AS pct_of_leader
FROM (SELECT customer_segment, count(order_id) AS orders FROM rpt
      WHERE customer_segment IS NOT NULL GROUP BY 1) b""")

STATE_REVENUE_RANK_SQL = with_report(f"""
SELECT customer_state, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, customer_state) AS INTEGER) AS rank,
       CAST(CASE WHEN max(revenue) OVER () = 0 THEN 0
                 ELSE {half_up('100 * revenue', 'max(revenue) OVER ()', 0)} END AS INTEGER) AS pct_of_leader
FROM ({_STATES}) t""")

KPI_CUBE_SQL = with_report(f"""
SELECT CASE WHEN grouping(order_year) = 1 THEN 'all' ELSE CAST(order_year AS VARCHAR) END AS period,
       CASE WHEN grouping(customer_segment) = 1 THEN 'all' ELSE customer_segment END AS segment,
       CASE WHEN grouping(customer_state) = 1 THEN 'all' ELSE customer_state END AS state,
       CASE WHEN grouping(primary_category) = 1 THEN 'all' ELSE primary_category END AS category,
       {_KPIS}
FROM rpt
GROUP BY CUBE (order_year, customer_segment, customer_state, primary_category)
HAVING (grouping(order_year) = 1 OR order_year IS NOT NULL)
   AND (grouping(customer_segment) = 1 OR customer_segment IS NOT NULL)
   AND (grouping(customer_state) = 1 OR customer_state IS NOT NULL)
   AND (grouping(primary_category) = 1 OR primary_category IS NOT NULL)""")

BUSINESS_OVERVIEW_SQL = with_report(f"""
SELECT 'kpis' AS panel, CAST(NULL AS VARCHAR) AS group_key, total_orders AS orders, total_revenue AS revenue,
       avg_order_value AS avg_value, avg_delivery_days AS avg_days, delivery_rate, retention_rate
FROM (SELECT {_KPIS} FROM rpt)
UNION ALL
SELECT 'trend', printf('%04d-%02d', order_year, order_month_num), count(order_id),
       CAST(sum(total_order_value) AS DECIMAL(18,2)), NULL, NULL, NULL, NULL FROM rpt GROUP BY order_year, order_month_num
UNION ALL
SELECT 'segments', customer_segment, count(order_id), CAST(sum(total_order_value) AS DECIMAL(18,2)), NULL, NULL, NULL, NULL
FROM rpt WHERE customer_segment IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'states', customer_state, orders, revenue, NULL, avg_delivery, NULL, NULL FROM ({_STATES})
UNION ALL
SELECT 'delivery', delivery_speed_tier, count(order_id), NULL, NULL, NULL, NULL, NULL
FROM rpt WHERE delivery_speed_tier IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payments', primary_payment_type, count(order_id), CAST(sum(total_order_value) AS DECIMAL(18,2)), NULL, NULL, NULL, NULL
FROM rpt WHERE primary_payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'categories', primary_category, orders, revenue, avg_order_value, NULL, NULL, NULL FROM ({_CATEGORIES})
UNION ALL
SELECT 'weekdays', CAST(order_day_of_week AS VARCHAR), count(order_id), NULL, NULL, NULL, NULL, NULL FROM rpt GROUP BY 2
""")

BUSINESS_OVERVIEW_SQL = (
    "SELECT *, 'all' AS period, 'all' AS segment, 'all' AS state, 'all' AS category FROM ("
    + BUSINESS_OVERVIEW_SQL + ")"
)


def _counts(column: str, where: str = "") -> str:
    return with_report(f"""
SELECT {column}, count(*) AS count FROM rpt {where} GROUP BY 1 ORDER BY count DESC, {column} NULLS FIRST""")


STATUS_COUNTS_SQL = _counts("order_status")
DELIVERED_TIER_COUNTS_SQL = _counts("delivery_speed_tier", "WHERE is_delivered")
SEGMENT_COUNTS_SQL = _counts("customer_segment")
PAYMENT_COUNTS_SQL = _counts("primary_payment_type")

DELIVERED_TOTALS_SQL = with_report(f"""
SELECT CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(18,2)) AS delivered_revenue,
       CAST(coalesce({half_up('sum(total_order_value)', 'count(total_order_value)', 2)}, 0) AS DECIMAL(18,2)) AS avg_order_value,
       CAST(coalesce({half_up('sum(days_to_deliver)', 'count(days_to_deliver)', 1)}, 0) AS DECIMAL(9,1)) AS avg_delivery_days
FROM rpt WHERE is_delivered""")

SEGMENT_REVENUE_SQL = with_report("""
SELECT customer_segment, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM rpt GROUP BY 1 ORDER BY revenue DESC, customer_segment NULLS FIRST""")

_STATE_DAYS = f"""
SELECT customer_state, CAST({half_up('sum(days_to_deliver)', 'count(days_to_deliver)', 1)} AS DECIMAL(9,1)) AS avg_days,
       count(order_id) AS orders
FROM rpt WHERE is_delivered GROUP BY 1"""
FASTEST_STATES_SQL = with_report(
    f"SELECT * FROM ({_STATE_DAYS}) ORDER BY avg_days NULLS LAST, customer_state NULLS LAST LIMIT 10")
SLOWEST_STATES_SQL = with_report(
    f"SELECT * FROM ({_STATE_DAYS}) ORDER BY avg_days DESC NULLS LAST, customer_state NULLS LAST LIMIT 10")

VALUE_BY_DELIVERY_SPEED_SQL = with_report(f"""
SELECT delivery_speed_tier,
       CAST({half_up('sum(total_order_value)', 'count(total_order_value)', 2)} AS DECIMAL(18,2)) AS avg_value,
       count(order_id) AS orders
FROM rpt WHERE is_delivered GROUP BY 1""")

BUSIEST_WEEKDAYS_SQL = with_report("""
SELECT order_day_of_week, count(order_id) AS orders FROM rpt GROUP BY 1 ORDER BY orders DESC, 1""")

PAYMENT_REVENUE_SQL = with_report("""
SELECT primary_payment_type, count(order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue
FROM rpt GROUP BY 1 ORDER BY revenue DESC, primary_payment_type NULLS FIRST""")

REPEAT_REVENUE_SHARE_SQL = with_report(f"""
SELECT customer_type, revenue,
       CAST({half_up('100 * revenue', 'sum(revenue) OVER ()', 1)} AS DECIMAL(9,1)) AS share_pct
FROM (
  SELECT 'repeat' AS customer_type,
         CAST(coalesce(sum(CASE WHEN customer_segment IN ('Repeat', 'Loyal') THEN total_order_value END), 0)
              AS DECIMAL(18,2)) AS revenue FROM rpt
  UNION ALL
  SELECT 'one_time', CAST(coalesce(sum(CASE WHEN customer_segment = 'One Time' THEN total_order_value END), 0)
              AS DECIMAL(18,2)) FROM rpt)""")

CATEGORY_DISPLAY_LABELS_SQL = with_report("""
SELECT primary_category,
       CASE WHEN primary_category IS NULL THEN 'Unknown' ELSE substr(array_to_string(
         list_transform(string_split(lower(replace(primary_category, '_', ' ')), ' '),
                        lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), 1, 20) END AS label
FROM (SELECT DISTINCT primary_category FROM rpt)""")

CATEGORY_MONTHLY_TREND_SQL = with_report("""
SELECT primary_category, order_year, order_month_num, count(order_id) AS orders,
       CAST(sum(total_order_value) AS DECIMAL(18,2)) AS revenue,
       count(CASE WHEN is_delivered THEN 1 END) AS delivered_orders
FROM rpt WHERE primary_category IS NOT NULL GROUP BY 1, 2, 3""")

STATE_MONTH_LATE_SHARE_SQL = with_report(f"""
SELECT customer_state, order_year, order_month_num, count(*) AS delivered,
       count(CASE WHEN delivery_status = 'Late' THEN 1 END) AS late,
       CAST({half_up("100 * count(CASE WHEN delivery_status = 'Late' THEN 1 END)", 'count(*)', 1)} AS DECIMAL(9,1)) AS late_pct
FROM rpt WHERE is_delivered AND customer_state IS NOT NULL GROUP BY 1, 2, 3""")

COHORT_RETENTION_SQL = "WITH " + MODEL_CTES + f""",
pm_ AS (SELECT DISTINCT customer_unique_id AS p, year(ordered_at) * 12 + month(ordered_at) - 1 AS m
        FROM rpt WHERE customer_unique_id IS NOT NULL),
co_ AS (SELECT p, min(m) AS c FROM pm_ GROUP BY p),
sz_ AS (SELECT c, count(*) AS n FROM co_ GROUP BY c)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, CAST(m - c AS INTEGER) AS months_since,
       n AS cohort_size, count(*) AS active_persons,
       CAST({half_up('100 * count(*)', 'n', 1)} AS DECIMAL(9,1)) AS active_pct
FROM pm_ JOIN co_ USING (p) JOIN sz_ USING (c) GROUP BY c, m - c, n"""

SELLER_DELIVERY_PERFORMANCE_SQL = with_report(f"""
SELECT i.seller_id, count(*) AS delivered_orders,
       count(CASE WHEN r.delivery_status = 'Late' THEN 1 END) AS late_orders,
       CAST({half_up("100 * count(CASE WHEN r.delivery_status = 'Late' THEN 1 END)", 'count(*)', 1)} AS DECIMAL(9,1)) AS late_pct,
       CAST({half_up('sum(r.days_to_deliver)', 'count(r.days_to_deliver)', 1)} AS DECIMAL(9,1)) AS avg_days,
       CAST(sum(i.rev) AS DECIMAL(18,2)) AS item_revenue
FROM (SELECT seller_id, order_id, sum(coalesce(price, 0)) AS rev FROM stg_order_items
      WHERE seller_id IS NOT NULL GROUP BY 1, 2) i
JOIN rpt r ON r.order_id = i.order_id AND r.is_delivered
GROUP BY i.seller_id""")

SELLER_STATE_FLOWS_SQL = with_report(f"""
SELECT seller_state, customer_state, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(rev) AS DECIMAL(18,2)) AS item_revenue,
       CAST({half_up('sum(days_to_deliver)', 'count(days_to_deliver)', 1)} AS DECIMAL(9,1)) AS avg_days
FROM (
  SELECT s.seller_state, r.customer_state, i.order_id, count(*) AS items, sum(coalesce(i.price, 0)) AS rev,
         max(r.days_to_deliver) AS days_to_deliver
  FROM stg_order_items i
  JOIN stg_sellers s ON s.seller_id = i.seller_id
  JOIN rpt r ON r.order_id = i.order_id AND r.is_delivered
  WHERE s.seller_state IS NOT NULL AND r.customer_state IS NOT NULL
  GROUP BY 1, 2, 3)
GROUP BY 1, 2""")

PAYMENT_INSTALLMENT_PROFILE_SQL = with_report(f"""
SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(18,2)) AS total_value,
       CAST({half_up('sum(coalesce(payment_value, 0))', 'count(*)', 2)} AS DECIMAL(18,2)) AS avg_payment_value
FROM stg_order_payments GROUP BY 1, 2""")
