"""Independent DuckDB statements for the quality queries.

Each constant restates a check suite or counter in plain SQL over the report
CTE ``rpt`` (or the small shop's fact CTE); tests compare them with
:mod:`bazaar.operators.quality`.
"""

from __future__ import annotations

from bazaar.operators.demo_sql import DEMO_CTES
from bazaar.operators.models_sql import half_up, with_report


def _not_null(col: str, src: str) -> str:
    return f"""SELECT 'not_null' AS "check", '{col}' AS "column", count(*) FILTER (WHERE {col} IS NULL) = 0 AS success,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {col} IS NULL) / count(*) END::DOUBLE AS observed,
  count(*) AS element_count, count(*) FILTER (WHERE {col} IS NULL) AS unexpected_count FROM {src}"""


def _share(kind: str, col: str, bad: str, mostly: str, src: str) -> str:
    e = f"count({col})"
    u = f"count(*) FILTER (WHERE {col} IS NOT NULL AND NOT ({bad}))"
    return f"""SELECT '{kind}', '{col}', ({e} = 0 OR ({e} - {u}) >= {mostly} * {e}),
  CASE WHEN {e} = 0 THEN 0.0 ELSE {u} / {e} END::DOUBLE, {e}, {u} FROM {src}"""


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _row_count(lo, hi, src: str) -> str:
    return (f"SELECT 'row_count_between' AS \"check\", CAST(NULL AS VARCHAR) AS \"column\", "
            f"count(*) BETWEEN {lo} AND {hi} AS success, count(*)::DOUBLE AS observed, "
            f"count(*) AS element_count, 0 AS unexpected_count FROM {src}")


REPORT_SUITE_VALIDATION_SQL = with_report("\nUNION ALL\n".join([
    _row_count(90000, 250000, "rpt"),
    _not_null("order_id", "rpt"), _not_null("customer_id", "rpt"),
    _not_null("order_status", "rpt"), _not_null("ordered_at", "rpt"),
    _share("in_set", "order_status", "order_status IN (" + _in(
        ["delivered", "shipped", "canceled", "invoiced", "processing", "unavailable", "approved", "created"]) + ")",
        "1", "rpt"),
    _share("between", "total_order_value", "total_order_value BETWEEN 0 AND 50000", "1", "rpt"),
    """SELECT 'mean_between', 'total_order_value',
  coalesce(count(total_order_value) > 0 AND sum(total_order_value) >= 50 * count(total_order_value)
           AND sum(total_order_value) <= 500 * count(total_order_value), false),
  avg(total_order_value)::DOUBLE, count(total_order_value), 0 FROM rpt""",
    _share("in_set", "delivery_speed_tier", "delivery_speed_tier IN ('Fast', 'Normal', 'Slow', 'Not Delivered')", "1", "rpt"),
    _share("between", "days_to_deliver", "days_to_deliver BETWEEN 0 AND 365", "0.95", "rpt"),
    _share("in_set", "customer_segment", "customer_segment IN ('One Time', 'Repeat', 'Loyal')", "0.95", "rpt"),
    _share("in_set", "primary_payment_type",
           "primary_payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')", "0.95", "rpt"),
    _share("between", "total_payment_value", "total_payment_value BETWEEN 0 AND 50000", "1", "rpt"),
]))

_SUITE_ = f"({REPORT_SUITE_VALIDATION_SQL})"

VALIDATION_SUMMARY_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE success) AS INTEGER) AS passed,
       CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS failed,
       CAST(count(*) AS INTEGER) AS total, count(*) FILTER (WHERE NOT success) = 0 AS success
FROM {_SUITE_}"""

QUALITY_SCORE_SQL = f"""
SELECT CAST(100 * count(*) FILTER (WHERE success) // count(*) AS INTEGER) AS score,
       CAST(count(*) FILTER (WHERE NOT success) AS INTEGER) AS red,
       CAST(count(*) FILTER (WHERE success AND unexpected_count > 0) AS INTEGER) AS yellow,
       CAST(count(*) FILTER (WHERE success AND unexpected_count = 0) AS INTEGER) AS green
FROM {_SUITE_}"""

_COUNTERS = """
SELECT count(order_id) AS total_orders,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
       count(*) FILTER (WHERE ordered_at IS NULL) AS null_dates,
       count(*) FILTER (WHERE total_order_value < 0) AS negative_values,
       count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN
         ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created'))
         AS invalid_statuses,
       count(*) FILTER (WHERE total_order_value = 0) AS zero_values
FROM rpt"""
QUALITY_COUNTERS_SQL = with_report(_COUNTERS)

QUALITY_CHECKLIST_SQL = with_report(f"""
SELECT 'volume' AS "check", total_orders BETWEEN 90000 AND 250000 AS passed, total_orders AS observed FROM ({_COUNTERS})
UNION ALL SELECT 'order_ids_not_null', null_order_ids = 0, null_order_ids FROM ({_COUNTERS})
UNION ALL SELECT 'customers_not_null', null_customers = 0, null_customers FROM ({_COUNTERS})
UNION ALL SELECT 'dates_not_null', null_dates = 0, null_dates FROM ({_COUNTERS})
UNION ALL SELECT 'no_negative_values', negative_values = 0, negative_values FROM ({_COUNTERS})
UNION ALL SELECT 'statuses_valid', invalid_statuses = 0, invalid_statuses FROM ({_COUNTERS})
UNION ALL SELECT 'few_zero_values', zero_values < 1000, zero_values FROM ({_COUNTERS})""")

CONSOLE_CHECKLIST_SQL = with_report("""
SELECT 'min_volume' AS "check", count(*) >= 90000 AS passed, count(*) AS observed FROM rpt
UNION ALL SELECT 'order_ids_not_null', count(*) FILTER (WHERE order_id IS NULL) = 0,
                 count(*) FILTER (WHERE order_id IS NULL) FROM rpt
UNION ALL SELECT 'customers_not_null', count(*) FILTER (WHERE customer_id IS NULL) = 0,
                 count(*) FILTER (WHERE customer_id IS NULL) FROM rpt
UNION ALL SELECT 'dates_not_null', count(*) FILTER (WHERE ordered_at IS NULL) = 0,
                 count(*) FILTER (WHERE ordered_at IS NULL) FROM rpt
UNION ALL SELECT 'no_negative_values', count(*) FILTER (WHERE total_order_value < 0) = 0,
                 count(*) FILTER (WHERE total_order_value < 0) FROM rpt""")

NULL_PROFILE_SQL = with_report("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows FROM rpt"
    for c in ("order_id", "customer_id", "order_status", "ordered_at", "total_order_value")))

VALUE_ANOMALIES_SQL = with_report("""
SELECT order_id, total_order_value, total_freight,
       CASE WHEN total_order_value < 0 THEN 'negative_value' WHEN total_order_value = 0 THEN 'zero_value'
            ELSE 'freight_above_value' END AS reason
FROM rpt WHERE total_order_value <= 0 OR total_freight > total_order_value""")

VALUE_DISTRIBUTIONS_SQL = with_report("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count,
       CAST({half_up('100 * count(*)', '(SELECT count(*) FROM rpt)', 2)} AS DECIMAL(9,2)) AS share_pct
FROM rpt GROUP BY {c}"""
    for c in ("order_status", "delivery_speed_tier", "customer_segment", "primary_payment_type")))

DELIVERY_TIME_PROFILE_SQL = with_report(f"""
SELECT count(*) AS orders, CAST({half_up('sum(days_to_deliver)', 'count(*)', 1)} AS DECIMAL(9,1)) AS avg_days,
       max(days_to_deliver) AS max_days
FROM rpt WHERE is_delivered AND days_to_deliver IS NOT NULL""")


def _demo_suite(gate: bool) -> str:
    unique = """SELECT 'unique', 'order_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0,
  coalesce(sum(n) FILTER (WHERE n > 1), 0)::DOUBLE, CAST(coalesce(sum(n), 0) AS BIGINT),
  CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT order_id, count(*) AS n FROM fct_orders WHERE order_id IS NOT NULL GROUP BY 1)"""
    parts = [_not_null("order_id", "fct_orders"), unique]
    if not gate:
        parts.append(_not_null("customer_name", "fct_orders"))
    parts += [_share("in_set", "status", "status IN ('completed', 'cancelled', 'pending')", "1", "fct_orders"),
              _share("between", "order_amount", "order_amount BETWEEN 0 AND 10000", "1", "fct_orders")]
    if not gate:
        parts.append(_row_count(1, 10000, "fct_orders"))
    return f"WITH {DEMO_CTES}\n" + "\nUNION ALL\n".join(parts)


DEMO_SUITE_VALIDATION_SQL = _demo_suite(False)
DEMO_GATE_CHECKS_SQL = _demo_suite(True)
