"""Independent DuckDB statements for the health queries."""

from __future__ import annotations

from bazaar.operators.models_sql import MODEL_CTES, half_up

_INVENTORY = [
    ("shop_orders", "Ingestion"), ("shop_customers", "Ingestion"), ("order_lines", "Ingestion"),
    ("order_payments", "Ingestion"), ("products", "Ingestion"), ("sellers", "Ingestion"),
    ("category_translation", "Ingestion"),
    ("stg_orders", "Transformation"), ("stg_customers", "Transformation"),
    ("stg_order_items", "Transformation"), ("stg_order_payments", "Transformation"),
    ("stg_products", "Transformation"), ("stg_sellers", "Transformation"),
    ("order_facts", "Modeling"), ("customer_dimension", "Modeling"), ("product_dimension_", "Modeling"),
    ("seller_dimension_", "Modeling"), ("payment_dimension", "Modeling"), ("rpt", "Analytics Layer"),
]
_NAMES = {"order_facts": "fct_shop_orders", "customer_dimension": "dim_customers",
          "product_dimension_": "dim_products", "seller_dimension_": "dim_sellers",
          "payment_dimension": "dim_payments", "rpt": "rpt_orders"}

INVENTORY_CTES = MODEL_CTES + """,
product_dimension_ AS (SELECT product_id FROM stg_products),
seller_dimension_ AS (SELECT seller_id FROM stg_sellers),
inventory_ AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{_NAMES.get(src, src)}' AS table_name, '{layer}' AS layer, count(*) AS row_count FROM {src}"
    for src, layer in _INVENTORY) + ")"

TABLE_INVENTORY_SQL = f"WITH {INVENTORY_CTES}\nSELECT table_name, layer, row_count, row_count > 0 AS healthy FROM inventory_"

LAYER_INVENTORY_SQL = f"""WITH {INVENTORY_CTES}
SELECT table_name,
       CASE WHEN layer = 'Ingestion' THEN 'Raw' WHEN table_name LIKE 'stg\\_%' ESCAPE '\\' THEN 'Staging'
            WHEN table_name LIKE 'dim\\_%' ESCAPE '\\' THEN 'Dimension'
            WHEN table_name LIKE 'fct\\_%' ESCAPE '\\' THEN 'Fact' ELSE 'Reporting' END AS layer,
       row_count, row_count > 0 AS healthy
FROM inventory_"""

PRODUCTION_TOTAL_SQL = f"""WITH {INVENTORY_CTES}
SELECT CAST(sum(row_count) AS BIGINT) AS production_rows FROM inventory_
WHERE table_name IN ('fct_shop_orders', 'dim_customers', 'dim_products', 'dim_sellers', 'rpt_orders')"""

GRAIN_COUNTS_SQL = f"""WITH {MODEL_CTES}
SELECT 'shop_orders' AS table_name, 'order_id' AS grain_column, count(order_id) AS grain_count FROM shop_orders
UNION ALL SELECT 'shop_customers', 'customer_id', count(customer_id) FROM shop_customers
UNION ALL SELECT 'order_lines', 'order_id', count(order_id) FROM order_lines
UNION ALL SELECT 'order_payments', 'order_id', count(order_id) FROM order_payments
UNION ALL SELECT 'products', 'product_id', count(product_id) FROM products
UNION ALL SELECT 'sellers', 'seller_id', count(seller_id) FROM sellers
UNION ALL SELECT 'fct_shop_orders', 'order_id', count(order_id) FROM order_facts
UNION ALL SELECT 'dim_customers', 'customer_unique_id', count(customer_unique_id) FROM customer_dimension
UNION ALL SELECT 'dim_products', 'product_id', count(product_id) FROM stg_products
UNION ALL SELECT 'dim_sellers', 'seller_id', count(seller_id) FROM stg_sellers
UNION ALL SELECT 'rpt_orders', 'order_id', count(order_id) FROM rpt"""

THRESHOLD_CHECK_SQL = f"""WITH {INVENTORY_CTES}
SELECT t.table_name, t.min_rows, t.max_rows, i.row_count,
       coalesce(i.row_count IS NOT NULL AND (t.min_rows IS NULL OR i.row_count >= t.min_rows)
                AND (t.max_rows IS NULL OR i.row_count <= t.max_rows), false) AS within
FROM table_thresholds t LEFT JOIN inventory_ i ON i.table_name = t.table_name
WHERE t.is_active"""

LATEST_ORDER_SQL = f"WITH {MODEL_CTES}\nSELECT max(ordered_at) AS latest_order_at FROM rpt"

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in (
        "shop_orders", "shop_customers", "order_lines", "order_payments", "products", "sellers",
        "category_translation", "run_log", "activity_log", "table_thresholds", "demo_orders",
        "demo_customers"))

_OK = "status = 'success'"
RUN_STATISTICS_SQL = f"""
SELECT count(*) AS total_runs, count(*) FILTER (WHERE {_OK}) AS successful_runs,
       max(rows_processed) AS max_rows,
       CAST({half_up(f'sum(duration_seconds) FILTER (WHERE {_OK})', f'count(duration_seconds) FILTER (WHERE {_OK})', 0)} AS BIGINT) AS avg_duration,
       CAST({half_up(f'sum(rows_per_second) FILTER (WHERE {_OK})', f'count(rows_per_second) FILTER (WHERE {_OK})', 0)} AS BIGINT) AS avg_throughput,
       CAST({half_up(f'100 * count(*) FILTER (WHERE {_OK})', 'greatest(count(*), 1)', 1)} AS DECIMAL(9,1)) AS success_rate
FROM run_log"""

LATEST_RUN_SQL = """
SELECT coalesce(max(status), 'unknown') AS status, max(run_date) AS run_date,
       max(duration_seconds) AS duration_seconds, max(rows_processed) AS rows_processed
FROM (SELECT * FROM run_log ORDER BY run_date DESC, run_id DESC LIMIT 1)"""

RUN_HISTORY_SQL = """
SELECT run_id, pipeline_name, strftime(run_date, '%Y-%m-%d %H:%M') AS run_time, status, duration_seconds,
       rows_processed, rows_per_second
FROM run_log ORDER BY run_date DESC, run_id DESC LIMIT 30"""

RECENT_ACTIVITY_SQL = """
SELECT agent_name, run_time, status, summary, slack_channel
FROM activity_log ORDER BY run_time DESC, log_id DESC LIMIT 10"""

LATEST_RUN_PER_JOB_SQL = """
SELECT n.pipeline_name, coalesce(r.status, 'no_runs_found') AS status, r.run_date
FROM (VALUES ('shop_ingest'), ('shop_models'), ('shop_quality'), ('shop_report'), ('shop_backfill')) n(pipeline_name)
LEFT JOIN (SELECT pipeline_name, status, run_date, row_number() OVER
             (PARTITION BY pipeline_name ORDER BY run_date DESC, run_id DESC) AS rn FROM run_log) r
  ON r.pipeline_name = n.pipeline_name AND r.rn = 1"""

RUN_HEALTH_SCORE_SQL = f"""WITH {INVENTORY_CTES},
stats_ AS ({RUN_STATISTICS_SQL})
SELECT CAST((60000 * (SELECT count(*) FILTER (WHERE row_count > 0) FROM inventory_)
             + 40 * CAST((SELECT success_rate FROM stats_) * 10 AS BIGINT) * (SELECT count(*) FROM inventory_))
            // (1000 * (SELECT count(*) FROM inventory_)) AS INTEGER) AS health_score"""
