"""Bulk loads of landed CSV feeds into typed raw tables.

A load parses every file of every feed into fresh folders first.  Only when all
feeds parsed do their rows join the raw tables, by one append to the publication
log.  A bad or over-long value anywhere therefore fails the whole load, and a load
that stopped midway can be run again without loading any table twice.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.schemas import DEMO_ORDERS, RAW_SCHEMAS, TEXT_LIMITS
from bazaar.sources.csv_feeds import load_csv
from bazaar.sources.published import commit_versions, published_paths, write_version


def ensure_table(spark: SparkSession, path: str, name: str) -> None:
    """Create the raw table folder with its typed schema unless it already exists."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # Absent, or a folder without files: write an empty table carrying the schema.
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.mode("append").parquet(path)


def load_feeds(spark: SparkSession, landed: Mapping[str, str], raw_root: str) -> DataFrame:
    """Load each landed feed (table name to folder of CSV files) into the raw tables under ``raw_root``.

    Returns one row per table with the number of rows loaded.  Read the tables with :func:`loaded_rows`.
    """
    parts = {name: write_version(load_csv(spark, folder, RAW_SCHEMAS[name], TEXT_LIMITS.get(name)), raw_root, name)
             for name, folder in landed.items()}
    commit_versions(spark, raw_root, parts)
    counts = [raw_rows(spark, name, [path]).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_loaded"))
              for name, path in parts.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def raw_rows(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """All rows of a raw table in the given folders."""
    return (spark.read.schema(RAW_SCHEMAS[name]).parquet(*paths) if paths
            else spark.createDataFrame([], RAW_SCHEMAS[name]))


def loaded_rows(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """A raw table: the rows of all its complete loads, none before the first."""
    return raw_rows(spark, name, published_paths(spark, raw_root).get(name, []))


def load_demo_orders(spark: SparkSession, landed: str, raw_root: str, scratch: str) -> DataFrame:
    """Load the small shop's landed order CSV files; return the loaded rows."""
    typed = load_csv(spark, landed, DEMO_ORDERS)
    path = write_version(typed, scratch, "demo_orders")
    target = f"{raw_root.rstrip('/')}/demo_orders"
    ensure_table(spark, target, "demo_orders")
    loaded = spark.read.parquet(path)
    loaded.write.mode("append").parquet(target)
    return loaded
