"""Appending notes to the monitoring activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.schemas import ACTIVITY_LOG

SUMMARY_LIMIT = 500
ENTRY_COLUMNS = ("agent_name", "status", "summary", "slack_channel")


def activity_rows(entries: DataFrame, limit: int = SUMMARY_LIMIT) -> DataFrame:
    """Log rows for ``entries``: a fresh UUID, the current time, the summary cut to ``limit`` characters."""
    return entries.select(
        F.expr("uuid()").alias("log_id"),
        F.col("agent_name").cast("string").alias("agent_name"),
        F.localtimestamp().cast("timestamp_ntz").alias("run_time"),
        F.col("status").cast("string").alias("status"),
        F.substring(F.col("summary").cast("string"), 1, limit).alias("summary"),
        F.col("slack_channel").cast("string").alias("slack_channel"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in ACTIVITY_LOG.fields])


def append_activity(entries: DataFrame, log_path: str, limit: int = SUMMARY_LIMIT) -> DataFrame:
    """Append one log row per entry to the Parquet log at ``log_path``; earlier rows are untouched.

    Returns the appended entries without their id and time.
    """
    activity_rows(entries, limit).write.mode("append").parquet(log_path)
    return entries.select(
        F.col("agent_name").cast("string").alias("agent_name"),
        F.col("status").cast("string").alias("status"),
        F.substring(F.col("summary").cast("string"), 1, limit).alias("summary"),
        F.col("slack_channel").cast("string").alias("slack_channel"),
    )
