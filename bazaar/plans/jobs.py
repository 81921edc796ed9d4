"""Jobs that write tables: the report build, gated publishing, the small shop's
daily run, exports and monitoring.

Each job writes intermediate layers as Parquet and reads them back for the
next layer, so the lineage of the report never re-runs the staging
deduplication and a lost executor only repeats the current layer.  Tables
are published through :mod:`bazaar.sources.published`, so readers see the
previous build until a new one is complete.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import demo as D
from bazaar.operators import health as H
from bazaar.operators import metrics as M
from bazaar.operators import models as MO
from bazaar.operators import quality as Q
from bazaar.operators import staging as ST
from bazaar.schemas import REPORT_SCHEMA, REPORT_TABLE, RUN_LOG
from bazaar.sources.activity import append_activity
from bazaar.sources.published import commit_version, commit_versions, publish, published_path, write_version
from bazaar.sources.tables import RawTables, json_record, lineage_folder, workspace

REPORT_PARTITIONS = ("order_year",)


def build_order_report(raw: Mapping[str, DataFrame] | RawTables, target: str,
                       fast_days: int = 7, normal_days: int = 14,
                       repeat_from: int = 2, loyal_from: int = 3,
                       publish_report: bool = True) -> dict[str, str]:
    """Build and publish the staged, fact, dimension and report tables under ``target``.

    Layer by layer: the staged tables other than the orders are written first
    and read back, then the orders with their totals, from which the staged
    orders, the fact and the dimension tables follow, then the report,
    partitioned by ``order_year`` so that year slices prune files.  Orders are
    staged in the same step that adds their totals, as both group by order.
    All tables are published together at the end, so readers never see a mix
    of two builds.  With
    ``publish_report=False`` all tables are written but left unpublished, for a
    caller to validate the report and then publish them by the returned paths.
    Without the feed of sellers their two tables are left out.
    """
    spark = raw["shop_orders"].sparkSession
    staged = {
        "stg_customers": ST.stage_customers(raw["shop_customers"]),
        "stg_order_items": ST.stage_order_items(raw["order_lines"]),
        "stg_order_payments": ST.stage_order_payments(raw["order_payments"]),
        "stg_products": ST.stage_products(raw["products"], raw["category_translation"]),
    }
    if "sellers" in raw:
        staged["stg_sellers"] = ST.stage_sellers(raw["sellers"])
    paths = write_versions(staged, target)
    s = {name: spark.read.parquet(path) for name, path in paths.items()}

    rollup = MO.order_item_rollup(s["stg_order_items"], s["stg_products"])
    paths["dim_payments"] = write_version(MO.payment_dimension(s["stg_order_payments"]), target, "dim_payments")
    orders = ST.stage_orders(raw["shop_orders"])
    totals = MO.with_payment_totals(MO.with_item_totals(orders, rollup), spark.read.parquet(paths["dim_payments"]))
    # They feed four tables; writing them once cuts the lineage.
    enriched_path = write_version(totals, lineage_folder(spark, target), "orders_enriched")
    enriched = spark.read.parquet(enriched_path)
    models = {
        "stg_orders": enriched.select(*orders.columns),
        "fct_shop_orders": enriched.select(*MO.FACT_COLUMNS),
        "dim_customers": MO.customer_dimension(s["stg_customers"], enriched, repeat_from, loyal_from),
        "dim_products": MO.product_dimension(s["stg_products"], s["stg_order_items"]),
    }
    if "sellers" in raw:
        models["dim_sellers"] = MO.seller_dimension(s["stg_sellers"], s["stg_order_items"])
    paths.update(write_versions(models, target))

    rpt = MO.order_report(enriched, s["stg_customers"], spark.read.parquet(paths["dim_customers"]),
                          fast_days, normal_days)
    paths["rpt_orders"] = write_version(rpt, target, "rpt_orders", REPORT_PARTITIONS)
    if publish_report:
        commit_versions(spark, target, paths)
    return paths


def write_versions(tables: Mapping[str, DataFrame], target: str) -> dict[str, str]:
    """Write several independent tables as new versions, as concurrent Spark jobs.

    The tables of one layer do not depend on each other, so their jobs are
    submitted together and share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write_version, df, target, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report version; one without orders has no file, so the columns are declared."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_SCHEMA.fieldNames())


def order_report_build(spark: SparkSession, source: str) -> DataFrame:
    """Build every model table from the landed feeds and return the published report."""
    target = f"{workspace(spark, source)}/shop"
    return read_report(spark, build_order_report(RawTables(spark, source), target)["rpt_orders"])


def log_run(spark: SparkSession, target: str, name: str, status: str, started: float,
            rows: int | None) -> None:
    """Append one entry on a finished job to the run log under ``target``."""
    duration = max(1, round(time.time() - started))
    row = (uuid.uuid4().hex, name, dt.datetime.now().replace(microsecond=0), status, duration,
           rows, (rows // duration) if rows is not None else None)
    spark.createDataFrame([row], RUN_LOG).coalesce(1).write.mode("append").parquet(f"{target}/run_log")


def report_publish_gated(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build the report, validate it with the thirteen checks, publish it only if all pass.

    The check results are written either way; a failing run leaves all
    previous tables in force and is recorded as failed in the run log.
    """
    started = time.time()
    target = target or f"{workspace(spark, source)}/shop"
    raw = RawTables(spark, source)
    paths = build_order_report(raw, target, publish_report=False)
    candidate = read_report(spark, paths["rpt_orders"])
    results_path = publish(Q.validate(candidate, Q.report_suite()), target, "rpt_orders_checks")
    summary = Q.validation_summary(spark.read.parquet(results_path)).first()
    published = bool(summary["success"])
    if published:
        commit_versions(spark, target, paths)
    log_run(spark, target, "shop_report", "success" if published else "failed", started, candidate.count())
    return spark.createDataFrame(
        [(int(summary["total"]), int(summary["passed"]), published)],
        "checks_total int, checks_passed int, published boolean")


def demo_models(raw: Mapping[str, DataFrame] | RawTables, target: str) -> str:
    """Rebuild the small shop's staged tables and write (not publish) a fact version."""
    spark = raw["demo_orders"].sparkSession
    orders_path = publish(ST.stage_demo_orders(raw["demo_orders"]), target, "stg_demo_orders")
    customers_path = publish(ST.stage_demo_customers(raw["demo_customers"]), target, "stg_demo_customers")
    facts = D.demo_order_facts(spark.read.parquet(orders_path), spark.read.parquet(customers_path))
    return write_version(facts, target, "fct_orders")


def demo_order_facts_build(spark: SparkSession, source: str) -> DataFrame:
    """Stage the small shop's feeds, publish its fact table and return it."""
    target = f"{workspace(spark, source)}/demo"
    path = demo_models(RawTables(spark, source), target)
    commit_version(spark, target, "fct_orders", path)
    return spark.read.parquet(path).select(*D.FACT_COLUMNS)


def daily_batch_run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The small shop's daily run: count, rebuild, gate with four checks, publish, record.

    ``fct_orders`` is replaced only when all four checks pass; the run is
    appended to the run log with status success or failed either way.
    """
    started = time.time()
    target = target or f"{workspace(spark, source)}/demo"
    raw = RawTables(spark, source)
    source_rows = raw["demo_orders"].count()
    path = demo_models(raw, target)
    results = Q.validate(spark.read.parquet(path), Q.demo_gate_suite())
    summary = Q.validation_summary(results).first()
    published = bool(summary["success"])
    if published:
        commit_version(spark, target, "fct_orders", path)
    status = "success" if published else "failed"
    log_run(spark, target, "demo_daily", status, started, source_rows)
    return spark.createDataFrame(
        [(source_rows, int(summary["total"]), int(summary["passed"]), published, status)],
        "source_rows bigint, checks_total int, checks_passed int, published boolean, status string")


def report_records(rpt: DataFrame) -> DataFrame:
    """One JSON object per report row: all columns, nulls kept, timestamps as text."""
    return rpt.select("order_id", json_record(rpt.columns).alias("record"))


def report_json_export(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the report as JSON lines to a fresh folder and return (order_id, record)."""
    from bazaar.plans.queries import report

    target = target or f"{workspace(spark, source)}/export"
    folder = f"{target}/rpt_orders_json/{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    report_records(report(spark, source)).select("record").write.text(folder)
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.order_id").alias("order_id"),
                        F.col("value").alias("record"))


def hourly_monitor(spark: SparkSession, source: str, log_path: str,
                   as_of: dt.datetime | None = None,
                   names: Sequence[str] = H.DEFAULT_JOBS) -> DataFrame:
    """Compute the monitor verdict, append one activity-log row for it, return the verdict.

    Only the one-row verdict reaches the driver; the log row is appended to
    the Parquet log at ``log_path``.
    """
    from bazaar.plans.queries import monitor_status

    as_of = as_of or spark.range(1).select(F.localtimestamp()).first()[0]  # in the session's time zone
    verdict = monitor_status(spark, source, as_of, names).first()
    log_status = H.LOG_STATUS[verdict["verdict"]]
    reasons = list(verdict["reasons"])
    summary = (f"Hourly monitor at {as_of:%Y-%m-%d %H:%M}: verdict {verdict['verdict']}; "
               f"reasons: {', '.join(reasons) if reasons else 'none'}")
    entry = spark.createDataFrame([("monitor", log_status, summary[:500], None)],
                                  "agent_name string, status string, summary string, slack_channel string")
    append_activity(entry, log_path)
    return spark.createDataFrame([(verdict["verdict"], reasons, log_status)],
                                 "verdict string, reasons array<string>, log_status string")


def published_report(spark: SparkSession, target: str) -> DataFrame | None:
    """The currently published report under ``target``, if any."""
    path = published_path(spark, target, REPORT_TABLE)
    return read_report(spark, path) if path else None


def quality_audit(spark: SparkSession, source: str, log_path: str) -> DataFrame:
    """Daily audit of the report and thresholds: a scored red, yellow and green report, logged.

    Red items are failed checks and breached thresholds, yellow items are
    passed checks that still found unexpected rows, the rest are green.  The
    score is the share of green and yellow items, rounded down.  One summary
    row is appended to the activity log under agent ``quality``.
    """
    from bazaar.plans.queries import report, threshold_check

    checks = Q.validate(report(spark, source), Q.report_suite()).select(
        F.concat_ws(":", F.col("check"), F.coalesce(F.col("column"), F.lit("table"))).alias("item"),
        F.when(~F.col("success"), F.lit("red"))
        .when(F.col("unexpected_count") > 0, F.lit("yellow")).otherwise(F.lit("green")).alias("color"))
    limits = threshold_check(spark, source).select(
        F.concat(F.lit("threshold:"), F.col("table_name")).alias("item"),
        F.when(F.col("within"), F.lit("green")).otherwise(F.lit("red")).alias("color"))
    items = checks.unionByName(limits)

    def listed(color: str):
        return F.sort_array(F.collect_list(F.when(F.col("color") == color, F.col("item"))))

    total = F.count(F.lit(1))
    red = F.count_if(F.col("color") == "red")
    audit = items.agg(
        F.when(total == 0, F.lit(100)).otherwise(
            F.call_function("div", (total - red) * 100, total)).cast("int").alias("score"),
        red.cast("int").alias("red"),
        F.count_if(F.col("color") == "yellow").cast("int").alias("yellow"),
        F.count_if(F.col("color") == "green").cast("int").alias("green"),
        listed("red").alias("red_items"), listed("yellow").alias("yellow_items"),
    ).first()
    status = "failure" if audit["red"] else ("warning" if audit["yellow"] else "success")
    summary = (f"Quality audit: score {audit['score']}/100; red {audit['red']}, yellow {audit['yellow']}, "
               f"green {audit['green']}. Red: {', '.join(audit['red_items']) or 'none'}. "
               f"Yellow: {', '.join(audit['yellow_items']) or 'none'}.")
    entry = spark.createDataFrame([("quality", status, summary, None)],
                                  "agent_name string, status string, summary string, slack_channel string")
    append_activity(entry, log_path)
    return spark.createDataFrame(
        [(audit["score"], audit["red"], audit["yellow"], audit["green"], list(audit["red_items"]),
          list(audit["yellow_items"]), status)],
        "score int, red int, yellow int, green int, red_items array<string>, "
        "yellow_items array<string>, log_status string")


def daily_insights(spark: SparkSession, source: str, log_path: str, target: str | None = None) -> DataFrame:
    """Write the day's findings, append one activity-log row about the run, and return the findings."""
    from bazaar.plans.queries import report

    target = target or f"{workspace(spark, source)}/reports"
    findings = spark.read.parquet(publish(M.insight_findings(report(spark, source)), target, "daily_insights"))
    summary = f"Daily insights: {findings.count()} rows on segments, delivery, weekdays, payments and repeat buyers."
    entry = spark.createDataFrame([("insights", "success", summary, None)],
                                  "agent_name string, status string, summary string, slack_channel string")
    append_activity(entry, log_path)
    return findings


def report_narrative(stats: DataFrame) -> DataFrame:
    """Plain-text daily business summary from the one-row daily report statistics."""
    def pairs(col: str):
        return F.array_join(F.transform(col, lambda p: F.concat_ws(
            " ", F.coalesce(p["value"], F.lit("(none)")), F.concat(F.lit("("), p["count"].cast("string"),
                                                                    F.lit(")")))), ", ")
    body = F.concat_ws(
        "\n",
        F.format_string("Orders in the report: %d (latest order %s).", F.col("total_orders"),
                        F.date_format("latest_order_at", "yyyy-MM-dd HH:mm")),
        F.format_string("Delivered revenue %s; mean order value %s; mean delivery %s days.",
                        F.col("delivered_revenue").cast("string"), F.col("avg_order_value").cast("string"),
                        F.col("avg_delivery_days").cast("string")),
        F.concat(F.lit("Orders by status: "), pairs("status_counts"), F.lit(".")),
        F.concat(F.lit("Delivered orders by speed: "), pairs("tier_counts"), F.lit(".")),
        F.concat(F.lit("Orders by segment: "), pairs("segment_counts"), F.lit(".")),
        F.concat(F.lit("Orders by payment type: "), pairs("payment_counts"), F.lit(".")),
        F.format_string("Data quality: %d of %d checks passed%s.", F.col("checks_passed"),
                        F.col("checks_total"),
                        F.when(F.col("has_issues"), F.lit("; some orders lack an id")).otherwise(F.lit(""))),
    )
    subject = F.format_string("Daily order report: %d orders, %d/%d checks passed",
                              F.col("total_orders"), F.col("checks_passed"), F.col("checks_total"))
    return stats.select(subject.alias("subject"), body.alias("body"))


def daily_report_narrative(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the daily report text to a dated folder and return it (subject, body)."""
    from bazaar.plans.queries import daily_report_stats

    target = target or f"{workspace(spark, source)}/reports"
    text = report_narrative(daily_report_stats(spark, source))
    path = publish(text, target, "daily_report")
    return spark.read.parquet(path)
