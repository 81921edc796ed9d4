"""Publishing tables so that readers see either the old or the new build.

Each publish writes the data into a fresh version folder and only then
appends one row to the folder's publication log.  Readers take the newest
logged version, so a job stopped midway leaves the previous version in
force and never a mix of old and new files.  Everything is plain Parquet
written by Spark, so the folder can live on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_FOLDER = "_publications"
LOG_SCHEMA = "table_name string, version string, path string, published_at timestamp_ntz"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LOG_FOLDER}"


def write_version(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` into a fresh, not yet published version folder; return its path.

    Zstandard stores the long hexadecimal ids of orders and customers in about half their length; Snappy does not.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/version-{version}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit_version(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Make a written version the current one by appending it to the publication log."""
    commit_versions(spark, root, {name: path})


def commit_versions(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Publish several written versions at once: one append of one log file.

    Readers switch from the old to the new versions of all the tables together.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(name, path.rstrip("/").rsplit("version-", 1)[-1], path, now) for name, path in paths.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))


def publish(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and publish it."""
    path = write_version(df, root, name, partition_by)
    commit_version(df.sparkSession, root, name, path)
    return path


def published_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Paths of all published versions of each table, oldest first."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # no publication log yet
    paths: dict[str, list[str]] = {}
    for row in sorted(log.collect(), key=lambda r: (r["published_at"], r["version"])):
        paths.setdefault(row["table_name"], []).append(row["path"])
    return paths


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest published version of ``name``, or ``None`` if never published."""
    return published_paths(spark, root).get(name, [None])[-1]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest published version of ``name``, or ``None`` if there is none."""
    path = published_path(spark, root, name)
    return spark.read.parquet(path) if path else None
