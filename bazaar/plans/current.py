"""Answering from the built report for as long as the files it was built from stay the same.

Each build records the path, size and time of every file that it is about to read, and publishes the record together with
its tables.  A later request compares the record with the files it finds.  A file that was added, removed or replaced, also
one that landed while the build ran, makes the next request build again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.models import ReportModels
from bazaar.plans.jobs import build_order_report, read_report
from bazaar.schemas import ORDER_DOMAIN_TABLES, REPORT_TABLE
from bazaar.sources.published import commit_versions, published_paths, write_version
from bazaar.sources.tables import read_raw, table_path

INPUTS_TABLE = "build_inputs"


def input_files(spark: SparkSession, source: str, names: Sequence[str]) -> DataFrame:
    """Path, size and modification time of every file of the landed tables; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([table_path(source, name) for name in names])
            .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at")))


def same_files(found: DataFrame, recorded: DataFrame) -> bool:
    """Whether two lists of files hold the same entries."""
    sides = found.withColumn("side", F.lit(1)).unionByName(recorded.withColumn("side", F.lit(-1)))
    return sides.groupBy("path", "size", "modified_at").agg(F.sum("side").alias("side")).where("side != 0").isEmpty()


def current_tables(spark: SparkSession, source: str, target: str,
                   names: Sequence[str] = ORDER_DOMAIN_TABLES) -> tuple[dict[str, str], bool]:
    """Paths of the built tables for the landed files of ``source``, and whether they had to be built now.

    Builds live under ``target``.  ``names`` are the landed tables to build from; the sellers may be left out.
    """
    paths = {name: versions[-1] for name, versions in published_paths(spark, target).items()}
    if INPUTS_TABLE in paths and same_files(input_files(spark, source, names), spark.read.parquet(paths[INPUTS_TABLE])):
        return paths, False
    # The record comes first: files that change from here on differ from it.
    record = write_version(input_files(spark, source, names), target, INPUTS_TABLE)
    built = build_order_report({name: read_raw(spark, source, name) for name in names}, target, publish_report=False)
    built[INPUTS_TABLE] = record
    commit_versions(spark, target, built)
    return built, True


class BuiltModels:
    """The tables of a build, as attributes named like those of :class:`bazaar.operators.models.ReportModels`."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self._spark, self._paths = spark, paths

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ReportModels.TABLE_NAMES:
            raise AttributeError(name)
        path = self._paths[name]
        return read_report(self._spark, path) if name == REPORT_TABLE else self._spark.read.parquet(path)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ReportModels.TABLE_NAMES}


def current_report(spark: SparkSession, source: str, target: str,
                   names: Sequence[str] = ORDER_DOMAIN_TABLES) -> tuple[DataFrame, bool]:
    """The order report for the landed files of ``source``, and whether it had to be built now."""
    paths, rebuilt = current_tables(spark, source, target, names)
    return read_report(spark, paths[REPORT_TABLE]), rebuilt
