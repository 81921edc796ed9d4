"""Independent DuckDB statements for the queries on time between events and on the days of the report."""

from __future__ import annotations

from bazaar.operators.models_sql import half_up, with_report

RUN_OUTAGES_SQL = """
WITH good AS (SELECT pipeline_name, run_date FROM run_log WHERE status = 'success'),
gaps AS (
  SELECT pipeline_name, run_date AS started_at, lead(run_date) OVER (PARTITION BY pipeline_name ORDER BY run_date) AS ended_at FROM good
  UNION ALL
  SELECT pipeline_name, min(run_date), NULL FROM run_log
  WHERE pipeline_name NOT IN (SELECT pipeline_name FROM good) GROUP BY 1),
timed AS (SELECT *, coalesce(ended_at, (SELECT max(run_date) FROM run_log)) AS until FROM gaps)
SELECT pipeline_name, started_at, ended_at, date_diff('second', started_at, until) // 3600 AS gap_hours,
       (SELECT count(*) FROM run_log r WHERE r.pipeline_name = t.pipeline_name AND r.status = 'failed'
        AND r.run_date BETWEEN t.started_at AND t.until) AS failed_runs
FROM timed t WHERE date_diff('second', started_at, until) > 24 * 3600"""

NOTES_WITH_LATEST_RUN_SQL = """
SELECT n.log_id, n.agent_name, n.run_time, n.status AS note_status, r.run_id, r.pipeline_name, r.run_date, r.status AS run_status,
       date_diff('second', r.run_date, n.run_time) // 60 AS minutes_since_run
FROM activity_log n LEFT JOIN LATERAL (
  SELECT * FROM run_log WHERE run_date <= n.run_time ORDER BY run_date DESC, run_id DESC LIMIT 1) r ON true"""

ADDRESS_HISTORY_SQL = with_report("""
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_zip_code_prefix, customer_city, customer_state,
       valid_from, lead(valid_from) OVER w AS valid_to, orders
FROM (
  SELECT customer_unique_id, run, min(place) AS place, min(ordered_at) AS valid_from, count(*) AS orders,
         any_value(address).zip AS customer_zip_code_prefix, any_value(address).city AS customer_city, any_value(address).state AS customer_state
  FROM (
    SELECT *, sum(CASE WHEN place > 1 AND address IS NOT DISTINCT FROM previous THEN 0 ELSE 1 END)
                OVER (PARTITION BY customer_unique_id ORDER BY place) AS run
    FROM (
      SELECT c.customer_unique_id, o.ordered_at, {'zip': customer_zip_code_prefix, 'city': customer_city, 'state': customer_state} AS address,
             row_number() OVER p AS place, lag({'zip': customer_zip_code_prefix, 'city': customer_city, 'state': customer_state}) OVER p AS previous
      FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id WHERE c.customer_unique_id IS NOT NULL
      WINDOW p AS (PARTITION BY c.customer_unique_id ORDER BY o.ordered_at, o.order_id)))
  GROUP BY 1, 2)
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY place)""")

REVENUE_ANOMALIES_SQL = with_report("""
SELECT order_date, revenue, CASE WHEN level = 0 THEN 0 ELSE level * seasonal END AS expected_revenue,
       coalesce(abs(ratio - seasonal) > 8 * median(abs(ratio - seasonal)) OVER (), false) AS is_anomaly
FROM (
  WITH days AS (
    SELECT CAST(unnest(generate_series(min(ordered_at)::DATE, max(ordered_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS order_date FROM rpt),
  daily AS (
    SELECT order_date, CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(18,2)) AS revenue
    FROM days LEFT JOIN rpt ON ordered_at::DATE = order_date GROUP BY 1),
  levelled AS (
    SELECT d.order_date, d.revenue, CAST(sum(e.revenue) AS DOUBLE) / count(*) AS level
    FROM daily d JOIN daily e ON abs(d.order_date - e.order_date) <= 28 GROUP BY 1, 2),
  rated AS (SELECT *, CASE WHEN level <> 0 THEN CAST(revenue AS DOUBLE) / level END AS ratio FROM levelled)
  SELECT *, coalesce((SELECT median(o.ratio) FROM rated o WHERE o.order_date <> r.order_date
                      AND (o.order_date - r.order_date) % 364 = 0), 1) AS seasonal
  FROM rated r)""")

FULFILMENT_STAGE_TIMES_SQL = with_report(f"""
SELECT customer_state, stage, count(*) AS orders, count(*) FILTER (secs < 0) AS reversed,
       CAST({half_up('sum(secs) FILTER (secs >= 0)', '(3600 * count(*) FILTER (secs >= 0))', 1)} AS DECIMAL(18,1)) AS avg_hours,
       CAST({half_up('quantile_disc(secs, 0.5) FILTER (secs >= 0)', 'CAST(3600 AS BIGINT)', 1)} AS DECIMAL(18,1)) AS median_hours
FROM (
  SELECT customer_state, stage, date_diff('second', since, until) AS secs
  FROM (
    SELECT customer_state, 'approval' AS stage, ordered_at AS since, approved_at AS until FROM rpt WHERE is_delivered
    UNION ALL SELECT customer_state, 'handover', approved_at, shipped_at FROM rpt WHERE is_delivered
    UNION ALL SELECT customer_state, 'transit', shipped_at, delivered_at FROM rpt WHERE is_delivered)
  WHERE customer_state IS NOT NULL AND since IS NOT NULL AND until IS NOT NULL)
GROUP BY 1, 2""")
