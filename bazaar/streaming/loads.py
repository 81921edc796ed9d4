"""Incremental loads and running counts with Structured Streaming.

Progress lives in each query's checkpoint folder: the file source records
which files it has read and the sinks commit each micro-batch once, so a
stopped and restarted job neither skips nor repeats a file or a row.  Jobs
run with ``availableNow``: they drain what has landed and stop, which suits a
scheduler; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import latest_per_key, trim_lower
from bazaar.schemas import SHOP_ORDERS, TEXT_LIMITS
from bazaar.sources.csv_feeds import parse_feed, text_schema

SOURCE_FILE = "source_file"


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                limits: dict[str, int] | None = None) -> DataFrame:
    """Stream of typed rows from headered CSV files landing in ``landing``.

    Files are parsed with the same positional schema, blank-to-null rule,
    length limits and strict casts as the bulk load; each row carries the
    name of its file.
    """
    text = (spark.readStream.schema(text_schema(schema)).option("header", True)
            .option("escape", '"').option("mode", "FAILFAST").csv(landing))
    return parse_feed(text, schema, limits).withColumn(SOURCE_FILE, F.input_file_name())


def load_new_files(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                   checkpoint: str, limits: dict[str, int] | None = None) -> None:
    """Append every newly landed file's rows to ``target`` exactly once, then stop.

    The file source records the files it has taken in ``checkpoint`` and the
    Parquet sink commits each micro-batch once, so a restart skips files
    already loaded and never loads one twice.
    """
    query = (file_stream(spark, landing, schema, limits).writeStream.format("parquet")
             .option("path", target).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def load_order_files(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """Stream newly landed order files into the raw orders table."""
    load_new_files(spark, landing, SHOP_ORDERS, target, checkpoint, TEXT_LIMITS["shop_orders"])


def rows_per_file(spark: SparkSession, target: str, landing: str) -> DataFrame:
    """Rows loaded from each landed file, by file name; 0 for a file with a header only."""
    def name(path: str):
        return F.element_at(F.split(F.col(path), "/"), -1).alias("file_name")

    loaded = spark.read.parquet(target).groupBy(name(SOURCE_FILE)).agg(F.count(F.lit(1)).alias("rows"))
    landed = spark.read.format("binaryFile").load(landing).select(name("path"))  # lists the files without reading them
    return landed.join(loaded, "file_name", "left").select("file_name", F.coalesce("rows", F.lit(0)).alias("rows_loaded"))


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed micro-batch idempotent.
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def latest_orders_stream(rows: DataFrame) -> DataFrame:
    """Running latest row per order id (the one sorting last by all columns).

    A streaming ``max`` over a struct of all columns keeps one state entry per
    order id, so late rows and repeats in any later micro-batch fold in.
    """
    cols = [f.name for f in SHOP_ORDERS.fields]
    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max(F.struct(*cols)).alias("latest")))


def maintain_latest_orders(rows: DataFrame, updates: str, checkpoint: str) -> None:
    """Run :func:`latest_orders_stream`, appending each micro-batch's changed keys to ``updates``."""
    query = (latest_orders_stream(rows).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(updates))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def compact_updates(spark: SparkSession, updates: str, summaries: str) -> None:
    """Store the newest row of every order seen so far, so that later answers need not read its older updates."""
    newest = newest_orders(spark, updates, summaries)
    last = spark.read.parquet(updates).agg(F.max("batch")).first()[0]
    newest.write.mode("errorifexists").parquet(f"{summaries}/until={last}")


def newest_orders(spark: SparkSession, updates: str, summaries: str | None = None) -> DataFrame:
    """The latest row per order id: from the last summary, if there is one, and the updates after it."""
    changed = spark.read.parquet(updates)
    if summaries is not None:
        try:
            stored = spark.read.parquet(summaries)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            until = stored.agg(F.max("until")).first()[0]
            changed = changed.where(F.col("batch") > until)
            return latest_per_key(changed.select("latest.*").unionByName(stored.where(F.col("until") == until).drop("until")), ["order_id"])
    return latest_per_key(changed.select("latest.*"), ["order_id"])


def status_counts_from_updates(spark: SparkSession, updates: str, summaries: str | None = None) -> DataFrame:
    """Orders per cleaned status from the latest row of each order id."""
    return (newest_orders(spark, updates, summaries).groupBy(trim_lower("order_status").alias("order_status"))
            .agg(F.count(F.lit(1)).alias("orders")))


RUN_STATE_KEYS = ("pipeline_name", "run_day")


def run_counts_stream(runs: DataFrame) -> DataFrame:
    """Running per-job daily run counts and processed rows; late rows join their own day."""
    return (runs.groupBy("pipeline_name", F.to_date("run_date").alias("run_day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == F.lit("success")).alias("successful_runs"),
                 F.count_if(F.col("status") == F.lit("failed")).alias("failed_runs"),
                 F.sum(F.coalesce(F.col("rows_processed"), F.lit(0))).cast("bigint").alias("rows_processed")))


def maintain_run_counts(runs: DataFrame, updates: str, checkpoint: str) -> None:
    """Run :func:`run_counts_stream`, appending each micro-batch's changed groups to ``updates``."""
    query = (run_counts_stream(runs).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(updates))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_counts_from_updates(spark: SparkSession, updates: str) -> DataFrame:
    """The newest value of every (job, day) group: the one from the latest micro-batch."""
    changed = spark.read.parquet(updates)
    newest = changed.groupBy(*RUN_STATE_KEYS).agg(
        F.max_by(F.struct("runs", "successful_runs", "failed_runs", "rows_processed"), "batch")
        .alias("v"))
    return newest.select(*RUN_STATE_KEYS, "v.*")


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Stream of rows from Parquet files landing in ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)
