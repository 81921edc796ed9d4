"""Read-only queries over one folder of landed tables.

Every function has the signature ``(spark, source) -> DataFrame``, where
``source`` is a folder holding one ``<table>.parquet`` per landed table.  The
order report and its models are built lazily from the raw feeds, so each
query is one Catalyst plan from the Parquet scans to its result and reads
only the columns it needs.
"""

from __future__ import annotations

import contextvars
import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import audits as A
from bazaar.operators import buyers as B
from bazaar.operators import demo as D
from bazaar.operators import health as H
from bazaar.operators import merchandise as ME
from bazaar.operators import metrics as M
from bazaar.operators import models as MO
from bazaar.operators import profiles as PR
from bazaar.operators import quality as Q
from bazaar.operators import seasons as SE
from bazaar.operators import staging as ST
from bazaar.operators import timelines as TI
from bazaar.plans.current import BuiltModels, current_tables
from bazaar.plans.jobs import published_report
from bazaar.schemas import INVENTORY_LAYERS, ORDER_DOMAIN_TABLES, RAW_SCHEMAS
from bazaar.functions.rows import side_by_side
from bazaar.sources.published import publish
from bazaar.sources.tables import READ_ERRORS, RawTables, file_schema, workspace


# Within one composite query, its parts share one set of raw scans and model
# plans, so the plan is built once and identical sub-plans reuse shuffles.
_SHARED: contextvars.ContextVar[dict | None] = contextvars.ContextVar("bazaar_shared_plans", default=None)


def sharing_plans(fn):
    """Run ``fn`` with one shared set of raw scans and model plans per source."""
    @functools.wraps(fn)
    def run(*args, **kwargs):
        if _SHARED.get() is not None:
            return fn(*args, **kwargs)
        token = _SHARED.set({})
        try:
            return fn(*args, **kwargs)
        finally:
            _SHARED.reset(token)
    return run


def _shared(kind: str, spark: SparkSession, source: str, build):
    cache = _SHARED.get()
    if cache is None:
        return build()
    key = (kind, id(spark), source)
    if key not in cache:
        cache[key] = build()
    return cache[key]


def raw_tables(spark: SparkSession, source: str) -> RawTables:
    return _shared("raw", spark, source, lambda: RawTables(spark, source))


def report_models(spark: SparkSession, source: str) -> MO.ReportModels:
    return _shared("models", spark, source, lambda: MO.build_report_models(raw_tables(spark, source)))


REPORT_SOURCE_SETTING = "bazaar.report.source"


def current_models(spark: SparkSession, source: str) -> BuiltModels | MO.ReportModels:
    """The model tables as built from the present files of ``source``; builds them first when files changed.

    They are planned lazily instead when the session asks for that, or when a feed cannot be read, which then shows in
    the query that needs it.
    """
    def find():
        if spark.conf.get(REPORT_SOURCE_SETTING, "current") == "current":
            try:
                return BuiltModels(spark, current_tables(spark, source, f"{workspace(spark, source)}/current")[0])
            except READ_ERRORS:
                pass
        return report_models(spark, source)
    return _shared("current", spark, source, find)


def report(spark: SparkSession, source: str) -> DataFrame:
    """The order report of ``source``, by the session setting ``bazaar.report.source``.

    ``current`` (the default) reads the report built from the present files and
    builds it first when a file was added, removed or replaced.  ``published``
    reads the report last published by :func:`bazaar.plans.jobs.order_report_build`,
    whatever changed since.  In both, year slices prune partitions and the other
    slice filters reach the scan.  ``raw`` plans the report lazily from the raw
    feeds, within each query; the other two fall back to it when they find no report.
    """
    if spark.conf.get(REPORT_SOURCE_SETTING, "current") == "published":
        published = published_report(spark, f"{workspace(spark, source)}/shop")
        if published is not None:
            return published
    return current_models(spark, source).rpt_orders


# ---- staging and models ---------------------------------------------------------------------

def stage_orders(spark, source):
    return ST.stage_orders(raw_tables(spark, source)["shop_orders"])


def stage_customers(spark, source):
    return ST.stage_customers(raw_tables(spark, source)["shop_customers"])


def stage_order_items(spark, source):
    return ST.stage_order_items(raw_tables(spark, source)["order_lines"])


def stage_order_payments(spark, source):
    return ST.stage_order_payments(raw_tables(spark, source)["order_payments"])


def stage_products(spark, source):
    raw = raw_tables(spark, source)
    return ST.stage_products(raw["products"], raw["category_translation"])


def stage_sellers(spark, source):
    return ST.stage_sellers(raw_tables(spark, source)["sellers"])


def order_item_rollup(spark, source):
    return report_models(spark, source).item_rollup


def order_facts(spark, source):
    return report_models(spark, source).fct_shop_orders


def delivery_metrics(spark, source):
    return MO.delivery_metrics(stage_orders(spark, source))


def order_calendar(spark, source):
    return MO.order_calendar(stage_orders(spark, source))


def customer_dimension(spark, source):
    return report_models(spark, source).dim_customers


def product_dimension(spark, source):
    return report_models(spark, source).dim_products


def seller_dimension(spark, source):
    return report_models(spark, source).dim_sellers


def payment_dimension(spark, source):
    return report_models(spark, source).dim_payments


def order_report(spark, source):
    return report(spark, source)


# ---- sliced overview ------------------------------------------------------------------------

def order_slice(spark, source, period="all", segment="all", state="all", category="all"):
    return M.order_slice(report(spark, source), period, segment, state, category)


def business_kpis(spark, source, period="all", segment="all", state="all", category="all"):
    return M.business_kpis(order_slice(spark, source, period, segment, state, category))


def revenue_trend(spark, source, period="all", segment="all", state="all", category="all"):
    return M.revenue_trend(order_slice(spark, source, period, segment, state, category))


def segment_breakdown(spark, source, period="all", segment="all", state="all", category="all"):
    return M.segment_breakdown(order_slice(spark, source, period, segment, state, category))


def top_states(spark, source, period="all", segment="all", state="all", category="all"):
    return M.top_states(order_slice(spark, source, period, segment, state, category))


def delivery_breakdown(spark, source, period="all", segment="all", state="all", category="all"):
    return M.delivery_breakdown(order_slice(spark, source, period, segment, state, category))


def payment_breakdown(spark, source, period="all", segment="all", state="all", category="all"):
    return M.payment_breakdown(order_slice(spark, source, period, segment, state, category))


def top_categories(spark, source, period="all", segment="all", state="all", category="all"):
    return M.top_categories(order_slice(spark, source, period, segment, state, category))


def orders_by_weekday(spark, source, period="all", segment="all", state="all", category="all"):
    return M.orders_by_weekday(order_slice(spark, source, period, segment, state, category))


def payment_share(spark, source, period="all", segment="all", state="all", category="all"):
    return M.payment_share(order_slice(spark, source, period, segment, state, category))


def segment_share_of_leader(spark, source, period="all", segment="all", state="all", category="all"):
    return M.segment_share_of_leader(order_slice(spark, source, period, segment, state, category))


def state_revenue_rank(spark, source, period="all", segment="all", state="all", category="all"):
    return M.state_revenue_rank(order_slice(spark, source, period, segment, state, category))


def business_overview(spark, source, period="all", segment="all", state="all", category="all"):
    return M.business_overview(report(spark, source), period, segment, state, category)


def kpi_cube(spark, source):
    return M.kpi_cube(report(spark, source))


def buyers_in_any_slice(spark, source):
    """Distinct persons per slice, answered from a summary that is stored first."""
    summary = publish(B.buyer_summary(report(spark, source)), f"{workspace(spark, source)}/reports", "buyer_summary")
    return B.buyers_by_slice(spark.read.parquet(summary))


def category_display_labels(spark, source):
    return M.category_display_labels(report(spark, source))


def payment_display_labels(spark, source):
    return M.payment_display_labels(report(spark, source))


def product_sales_ranking(spark, source):
    m = current_models(spark, source)
    return ME.product_sales_ranking(m.stg_order_items, m.stg_orders, m.stg_products)


def category_affinity(spark, source):
    m = current_models(spark, source)
    return ME.category_affinity(m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_products)


def payment_reconciliation(spark, source):
    m = current_models(spark, source)
    return A.payment_reconciliation(m.fct_shop_orders, m.dim_payments)


def raw_link_audit(spark, source):
    return A.link_audit(raw_tables(spark, source))


def category_monthly_trend(spark, source):
    return M.category_monthly_trend(report(spark, source))


def cohort_retention(spark, source):
    return M.cohort_retention(report(spark, source))


def state_month_late_share(spark, source):
    return M.state_month_late_share(report(spark, source))


@sharing_plans
def seller_delivery_performance(spark, source):
    m = current_models(spark, source)
    return M.seller_delivery_performance(m.stg_order_items, m.rpt_orders)


def delivery_days_quantiles(spark, source):
    return M.delivery_days_quantiles(report(spark, source))


def approx_buyers_by_state(spark, source):
    return M.approx_buyers_by_state(report(spark, source))


# ---- daily report and insights --------------------------------------------------------------

def status_counts(spark, source):
    return M.status_counts(report(spark, source))


def delivered_totals(spark, source):
    return M.delivered_totals(report(spark, source))


def delivered_tier_counts(spark, source):
    return M.delivered_tier_counts(report(spark, source))


def segment_counts(spark, source):
    return M.segment_counts(report(spark, source))


def payment_counts(spark, source):
    return M.payment_counts(report(spark, source))


@sharing_plans
def daily_report_stats(spark, source):
    rpt = report(spark, source)
    return M.daily_report_stats(rpt, Q.validate(rpt, Q.report_suite()))


def segment_revenue(spark, source):
    return M.segment_revenue(report(spark, source))


def fastest_states(spark, source):
    return M.fastest_states(report(spark, source))


def slowest_states(spark, source):
    return M.slowest_states(report(spark, source))


def value_by_delivery_speed(spark, source):
    return M.value_by_delivery_speed(report(spark, source))


def busiest_weekdays(spark, source):
    return M.busiest_weekdays(report(spark, source))


def payment_revenue(spark, source):
    return M.payment_revenue(report(spark, source))


def repeat_revenue_share(spark, source):
    return M.repeat_revenue_share(report(spark, source))


# ---- quality --------------------------------------------------------------------------------

def report_suite_validation(spark, source):
    return Q.validate(report(spark, source), Q.report_suite())


@sharing_plans
def validation_summary(spark, source):
    return Q.validation_summary(report_suite_validation(spark, source))


@sharing_plans
def quality_score(spark, source):
    return Q.quality_score(report_suite_validation(spark, source))


def quality_counters(spark, source):
    return Q.quality_counters(report(spark, source))


@sharing_plans
def quality_checklist(spark, source):
    return Q.quality_checklist(quality_counters(spark, source))


def console_checklist(spark, source):
    return Q.console_checklist(report(spark, source))


def null_profile(spark, source):
    return Q.null_profile(report(spark, source), Q.REPORT_CRITICAL_COLUMNS)


def value_anomalies(spark, source):
    return Q.value_anomalies(report(spark, source))


def value_distributions(spark, source):
    return Q.value_distributions(report(spark, source), Q.DISTRIBUTION_COLUMNS)


def delivery_time_profile(spark, source):
    return Q.delivery_time_profile(report(spark, source))


# ---- the small shop -------------------------------------------------------------------------

def stage_demo_orders(spark, source):
    return ST.stage_demo_orders(raw_tables(spark, source)["demo_orders"])


def stage_demo_customers(spark, source):
    return ST.stage_demo_customers(raw_tables(spark, source)["demo_customers"])


def demo_facts(spark, source):
    """The small shop's fact table, built lazily from its two feeds."""
    return D.demo_order_facts(stage_demo_orders(spark, source), stage_demo_customers(spark, source))


def demo_status_revenue(spark, source):
    return D.demo_status_revenue(demo_facts(spark, source))


def demo_daily_revenue(spark, source):
    return D.demo_daily_revenue(demo_facts(spark, source))


def demo_kpis(spark, source):
    return D.demo_kpis(demo_facts(spark, source))


def demo_order_listing(spark, source):
    return D.demo_order_listing(demo_facts(spark, source))


def demo_suite_validation(spark, source):
    return Q.validate(demo_facts(spark, source), Q.demo_suite())


def demo_gate_checks(spark, source):
    return Q.validate(demo_facts(spark, source), Q.demo_gate_suite())


def demo_quality_counters(spark, source):
    return Q.demo_quality_counters(demo_facts(spark, source))


# ---- health ---------------------------------------------------------------------------------

def inventory_tables(spark: SparkSession, source: str, names=None) -> dict:
    """The inventory tables: the seven raw feeds and the twelve models, as built or else planned lazily.

    ``names`` limits the result to those tables.  A table that cannot be read is ``None``.
    """
    wanted = set(names) if names is not None else set(INVENTORY_LAYERS)
    raw = raw_tables(spark, source)
    tables = {name: raw.get(name) for name in ORDER_DOMAIN_TABLES if name in wanted}
    for name in MO.ReportModels.TABLE_NAMES:
        if name in wanted:
            try:
                tables[name] = getattr(current_models(spark, source), name)
            except READ_ERRORS:  # a model whose inputs cannot be read is missing
                tables[name] = None
    return tables


def table_inventory(spark, source):
    return H.table_inventory(inventory_tables(spark, source))


def layer_inventory(spark, source):
    return H.layer_inventory(inventory_tables(spark, source))


def grain_counts(spark, source):
    return H.grain_counts(inventory_tables(spark, source))


@sharing_plans
def production_total(spark, source):
    return H.production_total(table_inventory(spark, source))


def latest_order(spark, source):
    return H.latest_order(report(spark, source))


def table_row_counts(spark, source):
    """Rows of each of the twelve landed tables, repeats and null rows included."""
    raw = raw_tables(spark, source)
    counts = H.table_inventory({n: raw.get(n) for n in RAW_SCHEMAS}, {n: "" for n in RAW_SCHEMAS})
    return counts.select("table_name", "row_count")


def frequent_values(spark, source):
    """Frequent values of every column of the order-domain feeds."""
    raw = raw_tables(spark, source)
    return functools.reduce(DataFrame.unionByName, [PR.frequent_values(raw[n], n) for n in ORDER_DOMAIN_TABLES])


def raw_key_discovery(spark, source):
    """Minimal keys and column dependencies of the order-domain feeds, which declare none."""
    raw = raw_tables(spark, source)
    with ThreadPoolExecutor(len(ORDER_DOMAIN_TABLES)) as pool:  # the tables do not wait for each other's jobs
        found = dict(zip(ORDER_DOMAIN_TABLES, pool.map(lambda n: PR.keys_and_dependencies(raw[n]), ORDER_DOMAIN_TABLES)))
    rows = [(name, ",".join(given), determined) for name, rules in found.items() for given, determined in rules]
    return spark.createDataFrame(rows, "table_name string, column_set string, determines string")


def table_columns(spark, source):
    """Columns of the twelve landed tables with position and type, from the files' schemas."""
    rows = []
    for name in RAW_SCHEMAS:
        try:
            schema = file_schema(spark, source, name)
        except READ_ERRORS:  # a missing or damaged table has no columns to list
            continue
        for i, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def run_statistics(spark, source):
    return H.run_statistics(raw_tables(spark, source)["run_log"])


def latest_run(spark, source):
    return H.latest_run(raw_tables(spark, source)["run_log"])


def run_history(spark, source):
    return H.run_history(raw_tables(spark, source)["run_log"])


def recent_activity(spark, source):
    return H.recent_activity(raw_tables(spark, source)["activity_log"])


def console_activity(spark, source):
    return H.console_activity(raw_tables(spark, source)["activity_log"])


def run_outages(spark, source):
    return TI.run_outages(raw_tables(spark, source)["run_log"])


def notes_with_latest_run(spark, source):
    raw = raw_tables(spark, source)
    return TI.notes_with_latest_run(raw["activity_log"], raw["run_log"])


def customer_address_history(spark, source):
    m = current_models(spark, source)
    return TI.address_history(m.stg_orders, m.stg_customers)


def revenue_anomalies(spark, source):
    return SE.revenue_anomalies(report(spark, source))


def revenue_forecast(spark, source):
    return SE.revenue_forecast(report(spark, source))


def fulfilment_stage_times(spark, source):
    return SE.fulfilment_stage_times(report(spark, source))


@sharing_plans
def run_health_score(spark, source):
    return H.run_health_score(table_inventory(spark, source), run_statistics(spark, source))


@sharing_plans
def quality_health_score(spark, source):
    return H.quality_health_score(layer_inventory(spark, source), console_checklist(spark, source))


@sharing_plans
def threshold_check(spark, source):
    """Active threshold rows against table row counts.

    The threshold table is configuration (a handful of rows), so its names
    are read first and only the inventory tables it names are counted.
    """
    thresholds = raw_tables(spark, source)["table_thresholds"]
    named = {r["table_name"] for r in
             thresholds.where(F.col("is_active") & F.col("table_name").isin(*INVENTORY_LAYERS))
             .select("table_name").distinct().collect()}
    wanted = {n: layer for n, layer in INVENTORY_LAYERS.items() if n in named}
    tables = inventory_tables(spark, source, wanted)
    inventory = (H.table_inventory(tables, wanted) if wanted else
                 thresholds.select(F.col("table_name"), F.lit(0).cast("bigint").alias("row_count"))
                 .where(F.lit(False)))
    return H.threshold_check(thresholds, inventory)


def freshness_sources(spark, source) -> dict:
    raw = raw_tables(spark, source)
    return {"shop_orders": (raw["shop_orders"], "order_purchase_timestamp"),
            "rpt_orders": (report(spark, source), "ordered_at")}


@sharing_plans
def freshness_check(spark, source, as_of: dt.datetime | None = None):
    return H.freshness_check(raw_tables(spark, source)["table_thresholds"],
                             freshness_sources(spark, source), as_of)


def latest_run_per_job(spark, source, names=H.DEFAULT_JOBS):
    return H.latest_run_per_job(raw_tables(spark, source)["run_log"], names)


@sharing_plans
def monitor_status(spark, source, as_of: dt.datetime | None = None, names=H.DEFAULT_JOBS):
    return H.monitor_status(
        latest_run_per_job(spark, source, names), report(spark, source),
        threshold_check(spark, source), freshness_check(spark, source, as_of))


@sharing_plans
def health_console(spark, source):
    """One-row summary: table health, latest order, console checks, quality health score."""
    layers = H.inventory_summary(layer_inventory(spark, source))
    passed = console_checklist(spark, source).agg(
        F.count_if(F.col("passed")).cast("int").alias("checks_passed"),
        F.count(F.lit(1)).cast("int").alias("checks_total"))
    row = side_by_side(layers, latest_order(spark, source), passed)
    score = H.quality_health_expr(F.col("healthy_tables"), F.col("total_tables"),
                                  F.col("checks_passed"), F.col("checks_total"))
    return row.select("total_tables", "healthy_tables", "latest_order_at", "checks_passed",
                      "checks_total", score.alias("score"), H.health_status(score).alias("status"))


@sharing_plans
def health_summary(spark, source):
    """One-row health page: inventory, production rows, report rows, runs and score.

    The nineteen-table inventory is aggregated once; every table figure and
    the health score derive from that one row.
    """
    tables = H.inventory_summary(table_inventory(spark, source))
    latest = latest_run(spark, source).select(F.col("status").alias("latest_run_status"),
                                              F.col("run_date").alias("latest_run_at"))
    out = side_by_side(tables, latest_order(spark, source), run_statistics(spark, source), latest)
    score = H.run_health_expr(F.col("healthy_tables"), F.col("total_tables"), F.col("success_rate"))
    return out.select("total_tables", "healthy_tables", "production_rows", "report_rows",
                      "latest_order_at", "total_runs", "successful_runs", "success_rate",
                      "avg_duration", "avg_throughput", "max_rows", "latest_run_status",
                      "latest_run_at", score.alias("health_score"))


# ---- ad-hoc SQL -----------------------------------------------------------------------------

def register_views(spark: SparkSession, source: str) -> list[str]:
    """Register the landed, staged, modelled and report tables as temporary views."""
    raw = raw_tables(spark, source)
    names = []
    for name in RAW_SCHEMAS:
        df = raw.get(name)
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    for name, df in current_models(spark, source).tables().items():
        df.createOrReplaceTempView(name)
        names.append(name)
    small_shop = {"stg_demo_orders": stage_demo_orders, "stg_demo_customers": stage_demo_customers, "fct_orders": demo_facts}
    for name, build in small_shop.items():
        build(spark, source).createOrReplaceTempView(name)
        names.append(name)
    return names


def run_sql(spark: SparkSession, source: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run one caller-written read-only statement over the registered tables.

    Values are passed as named parameters (``:name``), never pasted into the
    text.  The text runs as a subquery, where Spark's grammar allows nothing
    that writes.
    """
    register_views(spark, source)
    try:
        return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=args or {})
    except ParseException as e:
        raise ValueError("only a single read-only query is accepted") from e


ADHOC_EXAMPLE_SQL = (
    "SELECT order_status, count(*) AS orders, sum(total_order_value) AS revenue "
    "FROM rpt_orders GROUP BY order_status ORDER BY orders DESC, order_status"
)


def adhoc_sql(spark, source, sql: str = ADHOC_EXAMPLE_SQL, args: dict | None = None):
    return run_sql(spark, source, sql, args)


def seller_state_flows(spark, source):
    m = current_models(spark, source)
    return M.seller_state_flows(m.stg_order_items, m.stg_sellers, m.rpt_orders)


def payment_installment_profile(spark, source):
    return M.payment_installment_profile(current_models(spark, source).stg_order_payments)
