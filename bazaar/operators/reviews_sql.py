"""Independent DuckDB statements for the merchandise, audit and display queries."""

from __future__ import annotations

from bazaar.operators.models_sql import half_up, with_report

PRODUCT_SALES_RANKING_SQL = with_report("""
SELECT category, order_year, order_month_num, product_id, units, revenue,
       CAST(row_number() OVER (PARTITION BY category, order_year, order_month_num
                               ORDER BY revenue DESC, units DESC, product_id) AS INTEGER) AS revenue_rank,
       CAST(row_number() OVER (PARTITION BY category, order_year, order_month_num
                               ORDER BY units DESC, revenue DESC, product_id) AS INTEGER) AS units_rank
FROM (SELECT p.category_english AS category, CAST(year(o.ordered_at) AS INTEGER) AS order_year,
             CAST(month(o.ordered_at) AS INTEGER) AS order_month_num, i.product_id, count(*) AS units,
             CAST(sum(coalesce(i.price, 0)) AS DECIMAL(18,2)) AS revenue
      FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
      JOIN stg_products p ON p.product_id = i.product_id GROUP BY ALL)""")

CATEGORY_AFFINITY_SQL = with_report(f"""
SELECT category_a, category_b, persons_both, persons_a, persons_b,
       CAST({half_up('persons_both * everyone', 'persons_a * persons_b', 4)} AS DECIMAL(18,4)) AS lift
FROM (
  WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, p.category_english AS category
    FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
    JOIN stg_customers c ON c.customer_id = o.customer_id JOIN stg_products p ON p.product_id = i.product_id
    WHERE c.customer_unique_id IS NOT NULL AND p.category_english IS NOT NULL),
  buyers AS (SELECT category, count(*) AS persons FROM bought GROUP BY 1)
  SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons_both,
         any_value(a.persons) AS persons_a, any_value(b.persons) AS persons_b,
         (SELECT count(DISTINCT person) FROM bought) AS everyone
  FROM bought x JOIN bought y ON x.person = y.person AND x.category < y.category
  JOIN buyers a ON a.category = x.category JOIN buyers b ON b.category = y.category GROUP BY 1, 2)""")

PAYMENT_RECONCILIATION_SQL = with_report("""
SELECT order_id, total_order_value, total_payment_value,
       CAST(total_payment_value - total_order_value AS DECIMAL(18,2)) AS difference,
       CASE WHEN unknown THEN 'unknown_order' WHEN unpaid THEN 'unpaid'
            WHEN total_payment_value < total_order_value THEN 'underpaid' ELSE 'overpaid' END AS reason
FROM (SELECT coalesce(f.order_id, p.order_id) AS order_id, f.order_id IS NULL AS unknown, p.order_id IS NULL AS unpaid,
             coalesce(f.total_order_value, 0)::DECIMAL(18,2) AS total_order_value,
             coalesce(p.total_payment_value, 0)::DECIMAL(18,2) AS total_payment_value
      FROM order_facts f FULL JOIN payment_dimension p ON p.order_id = f.order_id)
WHERE total_payment_value <> total_order_value""")


def _link(child: str, column: str, parent: str, value: str = "{}") -> str:
    mine, known = value.format(column), f"SELECT {value.format(column)} FROM {parent} WHERE {column} IS NOT NULL"
    orphan = f"{column} IS NOT NULL AND {mine} NOT IN ({known})"
    return (f"SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table, "
            f"(SELECT count(*) FROM {child}) AS child_rows, (SELECT count(*) FROM {child} WHERE {column} IS NULL) AS null_rows, "
            f"(SELECT count(*) FROM {child} WHERE {orphan}) AS orphan_rows, "
            f"(SELECT count(DISTINCT {mine}) FROM {child} WHERE {orphan}) AS orphan_values")


RAW_LINK_AUDIT_SQL = "\nUNION ALL ".join([
    _link("shop_orders", "customer_id", "shop_customers"),
    _link("order_lines", "order_id", "shop_orders"),
    _link("order_payments", "order_id", "shop_orders"),
    _link("order_lines", "product_id", "products"),
    _link("order_lines", "seller_id", "sellers"),
    _link("products", "product_category_name", "category_translation", "lower(trim({}))"),
    _link("demo_orders", "customer_id", "demo_customers"),
])

PAYMENT_DISPLAY_LABELS_SQL = with_report("""
SELECT DISTINCT primary_payment_type,
       CASE primary_payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Boleto'
            WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card' WHEN 'not_defined' THEN 'Other'
            ELSE primary_payment_type END AS label,
       CASE primary_payment_type WHEN 'credit_card' THEN 'CC' WHEN 'boleto' THEN 'BL' WHEN 'voucher' THEN 'VC'
            WHEN 'debit_card' THEN 'DC' WHEN 'not_defined' THEN 'OT' ELSE '?' END AS short_label
FROM rpt WHERE primary_payment_type IS NOT NULL""")

CONSOLE_ACTIVITY_SQL = """
SELECT CASE status WHEN 'success' THEN 'green' WHEN 'warning' THEN 'yellow' ELSE 'red' END AS light,
       agent_name, strftime(run_time, '%Y-%m-%d %H:%M') AS run_time, slack_channel, summary
FROM (SELECT * FROM activity_log ORDER BY activity_log.run_time DESC NULLS LAST, log_id DESC NULLS LAST LIMIT 20)"""
