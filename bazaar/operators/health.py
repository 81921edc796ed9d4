"""Pipeline health: table inventory, run statistics, thresholds and freshness.

``tables`` arguments map a table name to its DataFrame, or to ``None`` when
the table is missing or unreadable; such a table counts 0 rows and is
unhealthy.  Counts of many tables are one union of global aggregates, so
they run as one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up
from bazaar.functions.rows import side_by_side
from bazaar.schemas import GRAIN_COLUMNS, INVENTORY_LAYERS, ORDER_DOMAIN_TABLES

RATE = "decimal(9,1)"


def _session(tables: Mapping[str, DataFrame | None]) -> SparkSession:
    for df in tables.values():
        if df is not None:
            return df.sparkSession
    return SparkSession.getActiveSession()


def _count_rows(tables: Mapping[str, DataFrame | None], names: Sequence[str],
                column_of=None) -> DataFrame:
    """One row per name: (table_name, row_count, readable); counts ``column_of(name)`` if given."""
    spark = _session(tables)
    parts = []
    missing = []
    for name in names:
        df = tables.get(name)
        if df is None:
            missing.append(name)
            continue
        counted = F.count(F.col(column_of(name))) if column_of else F.count(F.lit(1))
        parts.append(df.agg(F.lit(name).alias("table_name"), counted.alias("row_count"),
                            F.lit(True).alias("readable")))
    if missing:
        parts.append(spark.createDataFrame(
            [(n, 0, False) for n in missing], "table_name string, row_count bigint, readable boolean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_inventory(tables: Mapping[str, DataFrame | None],
                    layers: Mapping[str, str] = INVENTORY_LAYERS) -> DataFrame:
    """Row count, layer and health (more than 0 rows) of each inventory table."""
    counts = _count_rows(tables, list(layers))
    layer_col = F.create_map(*[x for n, v in layers.items() for x in (F.lit(n), F.lit(v))])[F.col("table_name")]
    return counts.select("table_name", layer_col.alias("layer"), "row_count",
                         (F.col("row_count") > 0).alias("healthy"))


def layer_by_prefix(name: Column, raw_tables: Sequence[str] = ORDER_DOMAIN_TABLES) -> Column:
    """Layer named from the table name: raw feeds, then stg_, dim_, fct_ prefixes."""
    return (F.when(name.isin(*raw_tables), F.lit("Raw"))
            .when(name.startswith("stg_"), F.lit("Staging"))
            .when(name.startswith("dim_"), F.lit("Dimension"))
            .when(name.startswith("fct_"), F.lit("Fact"))
            .otherwise(F.lit("Reporting")))


def layer_inventory(tables: Mapping[str, DataFrame | None],
                    names: Sequence[str] = tuple(INVENTORY_LAYERS)) -> DataFrame:
    """The inventory with layers named from prefixes; unreadable tables are 'Unknown'."""
    counts = _count_rows(tables, list(names))
    layer = F.when(~F.col("readable"), F.lit("Unknown")).otherwise(layer_by_prefix(F.col("table_name")))
    return counts.select("table_name", layer.alias("layer"), "row_count",
                         (F.col("row_count") > 0).alias("healthy"))


def grain_counts(tables: Mapping[str, DataFrame | None],
                 grains: Sequence[tuple[str, str]] = GRAIN_COLUMNS) -> DataFrame:
    """Non-null (not distinct) count of each table's grain column; 0 when missing."""
    grain_of = dict(grains)
    counts = _count_rows(tables, [t for t, _ in grains], column_of=grain_of.get)
    grain_col = F.create_map(*[x for t, g in grains for x in (F.lit(t), F.lit(g))])[F.col("table_name")]
    return counts.select("table_name", grain_col.alias("grain_column"),
                         F.col("row_count").alias("grain_count"))


PRODUCTION_TABLES = ("fct_shop_orders", "dim_customers", "dim_products", "dim_sellers", "rpt_orders")


def production_total(inventory: DataFrame, names: Sequence[str] = PRODUCTION_TABLES) -> DataFrame:
    """Sum of the inventory row counts of the fact, three dimensions and the report."""
    return inventory.where(F.col("table_name").isin(*names)).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("production_rows"))


def latest_order(rpt: DataFrame) -> DataFrame:
    """The latest purchase time of the report; null when it is empty."""
    return rpt.agg(F.max("ordered_at").alias("latest_order_at"))


def run_statistics(run_log: DataFrame) -> DataFrame:
    """Run counts, success rate, mean duration and throughput of successful runs, largest rows."""
    ok = F.col("status") == F.lit("success")
    duration = F.when(ok, F.col("duration_seconds"))
    rate = F.when(ok, F.col("rows_per_second"))
    total = F.count(F.lit(1))
    successes = F.count_if(ok)
    return run_log.agg(
        total.alias("total_runs"),
        successes.alias("successful_runs"),
        F.max("rows_processed").alias("max_rows"),
        ratio_half_up(F.sum(duration), F.count(duration), 0).cast("bigint").alias("avg_duration"),
        ratio_half_up(F.sum(rate), F.count(rate), 0).cast("bigint").alias("avg_throughput"),
        ratio_half_up(successes * 100, F.greatest(total, F.lit(1)), 1, RATE).alias("success_rate"),
    )


def _newest(value: Column, time_col: str, id_col: str) -> Column:
    return F.max_by(value, F.struct(F.col(time_col), F.col(id_col)))


def latest_run(run_log: DataFrame) -> DataFrame:
    """Status, time, duration and rows of the newest run; 'unknown' for an empty log."""
    newest = _newest(F.struct("status", "run_date", "duration_seconds", "rows_processed"),
                     "run_date", "run_id")
    return run_log.agg(newest.alias("r")).select(
        F.coalesce(F.col("r.status"), F.lit("unknown")).alias("status"),
        F.col("r.run_date").alias("run_date"),
        F.col("r.duration_seconds").alias("duration_seconds"),
        F.col("r.rows_processed").alias("rows_processed"),
    )


def run_history(run_log: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` newest runs, newest first, with the run time cut to the minute."""
    return run_log.orderBy(F.desc("run_date"), F.desc("run_id")).limit(n).select(
        "run_id", "pipeline_name", F.date_format("run_date", "yyyy-MM-dd HH:mm").alias("run_time"),
        "status", "duration_seconds", "rows_processed", "rows_per_second",
    )


def recent_activity(activity_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest monitoring notes, newest first, without their id."""
    return activity_log.orderBy(F.desc("run_time"), F.desc("log_id")).limit(n).select(
        "agent_name", "run_time", "status", "summary", "slack_channel")


def console_activity(activity_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest notes as the console shows them: a light for the status, the time cut to the minute."""
    status = F.col("status")
    light = F.when(status == "success", "green").when(status == "warning", "yellow").otherwise("red")
    return recent_activity(activity_log, n).select(
        light.alias("light"), "agent_name", F.date_format("run_time", "yyyy-MM-dd HH:mm").alias("run_time"),
        "slack_channel", "summary")


def _table_shares(inventory: DataFrame) -> DataFrame:
    return inventory.agg(F.count_if(F.col("healthy")).alias("healthy_tables"),
                         F.count(F.lit(1)).alias("total_tables"))


def run_health_expr(healthy: Column, total: Column, success_rate: Column) -> Column:
    """``floor(60 x healthy / total + 40 x success_rate / 100)`` in exact arithmetic.

    Written over one denominator, ``(6000 h + 40 r t) / (100 t)``, and
    rounded down by integral division; no tables means a zero table share.
    """
    return F.when(total == 0, F.floor(success_rate * F.lit(40) / F.lit(100))).otherwise(
        F.call_function("div", healthy * 6000 + success_rate * F.lit(40) * total, total * 100)
    ).cast("int")


def run_health_score(inventory: DataFrame, run_stats: DataFrame) -> DataFrame:
    """``floor(60 x healthy share + 40 x success_rate / 100)``, in exact arithmetic."""
    both = side_by_side(_table_shares(inventory), run_stats.select("success_rate"))
    return both.select(run_health_expr(F.col("healthy_tables"), F.col("total_tables"),
                                       F.col("success_rate")).alias("health_score"))


def quality_health_expr(healthy: Column, total: Column, passed: Column, checks: Column) -> Column:
    """``floor(50 x healthy / total + 50 x passed / checks)`` in exact arithmetic."""
    share_t = F.when(total == 0, F.lit(0)).otherwise(healthy)
    share_c = F.when(checks == 0, F.lit(0)).otherwise(passed)
    t1 = F.greatest(total, F.lit(1))
    c1 = F.greatest(checks, F.lit(1))
    return F.call_function("div", share_t * 50 * c1 + share_c * 50 * t1, t1 * c1).cast("int")


def health_status(score: Column) -> Column:
    """'Healthy' at 80 or more, else 'Warning'."""
    return F.when(score >= 80, F.lit("Healthy")).otherwise(F.lit("Warning"))


def quality_health_score(inventory: DataFrame, checklist: DataFrame) -> DataFrame:
    """``floor(50 x healthy share + 50 x passed check share)``; Healthy at 80 or more."""
    checks = checklist.agg(F.count_if(F.col("passed")).alias("passed"),
                           F.count(F.lit(1)).alias("checks"))
    both = side_by_side(_table_shares(inventory), checks)
    score = quality_health_expr(F.col("healthy_tables"), F.col("total_tables"), F.col("passed"),
                                F.col("checks"))
    return both.select(score.alias("score"), health_status(score).alias("status"))


def inventory_summary(inventory: DataFrame, production: Sequence[str] = ("fct_shop_orders",
                      "dim_customers", "dim_products", "dim_sellers", "rpt_orders"),
                      report: str = "rpt_orders") -> DataFrame:
    """One aggregate of the inventory: table counts, production rows and report rows."""
    name = F.col("table_name")
    return inventory.agg(
        F.count(F.lit(1)).cast("int").alias("total_tables"),
        F.count_if(F.col("healthy")).cast("int").alias("healthy_tables"),
        F.coalesce(F.sum(F.when(name.isin(*production), F.col("row_count"))), F.lit(0))
        .cast("bigint").alias("production_rows"),
        F.coalesce(F.sum(F.when(name == report, F.col("row_count"))), F.lit(0))
        .cast("bigint").alias("report_rows"),
    )


def threshold_check(thresholds: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each active threshold row against the row count of the table of exactly that name."""
    counts = inventory.select(F.col("table_name").alias("t_name"), "row_count")
    active = thresholds.where(F.col("is_active"))
    joined = active.join(counts, active["table_name"] == counts["t_name"], "left")
    rc = F.col("row_count")
    within = (rc.isNotNull()
              & (F.col("min_rows").isNull() | (rc >= F.col("min_rows")))
              & (F.col("max_rows").isNull() | (rc <= F.col("max_rows"))))
    return joined.select("table_name", "min_rows", "max_rows", "row_count",
                         F.coalesce(within, F.lit(False)).alias("within"))


def freshness_check(thresholds: DataFrame, sources: Mapping[str, tuple[DataFrame, str]],
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Age in whole hours of each monitored table's newest row, against its allowance.

    ``sources`` maps a table name to ``(DataFrame, time column)``; active
    threshold rows naming any other table get no output.  ``as_of`` is read as
    it is written, whatever the session's time zone; without one, the session's
    current local time counts.
    """
    parts = [df.agg(F.lit(name).alias("src_name"), F.max(col).alias("latest_at"))
             for name, (df, col) in sources.items()]
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    active = thresholds.where(F.col("is_active") & F.col("table_name").isin(*sources.keys()))
    joined = active.join(latest, active["table_name"] == latest["src_name"])
    as_of_lit = F.localtimestamp() if as_of is None else F.lit(str(as_of)).cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.col("latest_at"), as_of_lit)
    age = F.floor(seconds / F.lit(3600)).cast("bigint")
    fresh = F.col("max_freshness_hours").isNull() | F.coalesce(age <= F.col("max_freshness_hours"), F.lit(False))
    return joined.select("table_name", "latest_at", age.alias("age_hours"), fresh.alias("fresh"))


DEFAULT_JOBS = ("shop_ingest", "shop_models", "shop_quality", "shop_report", "shop_backfill")


def latest_run_per_job(run_log: DataFrame, names: Sequence[str] = DEFAULT_JOBS) -> DataFrame:
    """Newest run state per listed job name; 'no_runs_found' when it never ran."""
    spark = run_log.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "pipeline_name string")
    newest = (run_log.where(F.col("pipeline_name").isin(*names)).groupBy("pipeline_name")
              .agg(_newest(F.struct("status", "run_date"), "run_date", "run_id").alias("r")))
    return wanted.join(newest, "pipeline_name", "left").select(
        "pipeline_name",
        F.coalesce(F.col("r.status"), F.lit("no_runs_found")).alias("status"),
        F.col("r.run_date").alias("run_date"),
    )


RED_REASONS = ("failed_run", "null_order_ids", "threshold_breach")
YELLOW_REASONS = ("stale_data", "no_runs")


def monitor_status(jobs: DataFrame, rpt: DataFrame, thresholds: DataFrame,
                   freshness: DataFrame) -> DataFrame:
    """One green, yellow or red verdict with the sorted reason codes that apply."""
    def flag(df: DataFrame, code: str, cond: Column) -> DataFrame:
        return df.agg(F.lit(code).alias("reason"), F.coalesce(F.max(cond), F.lit(False)).alias("applies"))

    reasons = (
        flag(jobs, "failed_run", F.col("status") == F.lit("failed"))
        .unionByName(flag(rpt, "null_order_ids", F.col("order_id").isNull()))
        .unionByName(flag(thresholds, "threshold_breach", ~F.col("within")))
        .unionByName(flag(freshness, "stale_data", ~F.col("fresh")))
        .unionByName(flag(jobs, "no_runs", F.col("status") == F.lit("no_runs_found")))
    )
    codes = F.sort_array(F.collect_list(F.when(F.col("applies"), F.col("reason"))))
    summary = reasons.agg(codes.alias("reasons"))
    red = F.exists("reasons", lambda r: r.isin(*RED_REASONS))
    yellow = F.exists("reasons", lambda r: r.isin(*YELLOW_REASONS))
    verdict = F.when(red, F.lit("red")).when(yellow, F.lit("yellow")).otherwise(F.lit("green"))
    return summary.select(verdict.alias("verdict"), "reasons")


LOG_STATUS = {"green": "success", "yellow": "warning", "red": "failure"}


def log_status_of(verdict: Column) -> Column:
    """Activity-log status of a verdict: success, warning or failure."""
    return F.create_map(*[x for k, v in LOG_STATUS.items() for x in (F.lit(k), F.lit(v))])[verdict]
