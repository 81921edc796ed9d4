"""Keeping the published order report current as batches of raw rows land.

The job keeps every batch it received under its target folder, beside the report.  A refresh merges one batch into the
report and then publishes the new report together with the batch, by one append to the publication log.  A refresh that
stops midway has published neither, so the same batch can simply be sent again; a batch sent twice changes no report row.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import models as MO
from bazaar.operators.versions import version_changes
from bazaar.plans.jobs import REPORT_PARTITIONS, log_run, read_report, write_versions
from bazaar.plans.loads import raw_rows
from bazaar.plans.upsert import merged_parts
from bazaar.schemas import REPORT_INPUTS, REPORT_TABLE
from bazaar.sources.published import commit_versions, published_paths, write_version
from bazaar.sources.tables import stored_table

RECEIVED = "received_"
JOB_NAME = "shop_report"


def refresh_report(spark: SparkSession, target: str, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Merge a batch of raw rows into the report under ``target`` and publish both; build the report first if absent.

    ``batch`` maps raw table names to their new rows; tables without news may be left out.  Returns one row with the
    report's size and revenue afterwards and how many orders the batch added and changed.  Every refresh appends one
    entry to the run log under ``target``, also when it fails.
    """
    started = time.time()
    try:
        summary = _refresh(spark, target, batch)
    except Exception:
        log_run(spark, target, JOB_NAME, "failed", started, None)
        raise
    log_run(spark, target, JOB_NAME, "success", started, summary.first()["orders_total"])
    return summary


def _refresh(spark: SparkSession, target: str, batch: Mapping[str, DataFrame]) -> DataFrame:
    earlier = published_paths(spark, target)
    parts = write_versions({RECEIVED + name: df for name, df in batch.items()}, target)
    news = {name: [p for n, p in parts.items() if n == RECEIVED + name] for name in REPORT_INPUTS}
    raw = {name: raw_rows(spark, name, earlier.get(RECEIVED + name, []) + paths) for name, paths in news.items()}

    if REPORT_TABLE not in earlier:
        report, changes = MO.build_report_models(raw).rpt_orders, None
    else:
        before = read_report(spark, earlier[REPORT_TABLE][-1])
        kept, rebuilt = merged_parts(before, raw, {name: raw_rows(spark, name, paths) for name, paths in news.items()})
        rebuilt = stored_table(rebuilt)
        report = kept.unionByName(rebuilt)
        # Only rows built anew can differ, so only their earlier versions are compared.
        changes = version_changes(before.join(rebuilt.select("order_id"), "order_id", "left_semi"), rebuilt, "order_id")
    path = write_version(report, target, REPORT_TABLE, REPORT_PARTITIONS)

    orders, revenue = read_report(spark, path).agg(
        F.count("*"), F.coalesce(F.sum("total_order_value"), F.lit(0)).cast(MO.MONEY)).first()
    added, changed = (orders, 0) if changes is None else changes.agg(
        F.count_if(F.col("change") == "added"), F.count_if(F.col("change") == "changed")).first()
    commit_versions(spark, target, {**parts, REPORT_TABLE: path})
    return spark.createDataFrame([(orders, added, changed, revenue)],
                                 f"orders_total bigint, orders_added bigint, orders_changed bigint, revenue {MO.MONEY}")
