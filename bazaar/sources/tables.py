"""Reading landed tables and publishing model tables.

Landed tables live as Parquet under one folder, one ``<name>.parquet`` per
table.  A read raises an error when a declared column is absent from the files,
so that a renamed column never passes as one full of nulls.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bazaar.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class MissingColumns(ValueError):
    """A landed table lacks columns that its declaration names."""


# What reading a missing, damaged or changed table raises.
READ_ERRORS = (PySparkException, Py4JJavaError, MissingColumns)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table with its declared column list and types."""
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(folder, name))
    absent = set(schema.fieldNames()) - set(file_schema(spark, folder, name).fieldNames())
    if absent:
        raise MissingColumns(f"{name} has no column {', '.join(sorted(absent))}")
    return spark.read.schema(schema).parquet(table_path(folder, name))


def file_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Columns and types that the table's files have."""
    return spark.read.parquet(table_path(folder, name)).schema


class RawTables:
    """Lazy access to the landed tables of one folder.

    Each attribute access builds a fresh scan; nothing is read until an action
    runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = read_raw(self.spark, self.folder, name)
        return self._scans[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or ``None`` when it is missing or unreadable."""
        try:
            return self[name]  # reads a footer, which raises for a missing or damaged file
        except READ_ERRORS:
            return None

    def __contains__(self, name: str) -> bool:
        return name in RAW_SCHEMAS

    def names(self) -> Iterable[str]:
        return RAW_SCHEMAS.keys()


def workspace(spark: SparkSession, source_folder: str) -> str:
    """Shared folder where jobs over ``source_folder`` keep their tables.

    Taken from the session setting ``bazaar.warehouse.dir`` or else Spark's
    warehouse directory, so on a cluster it is the shared warehouse.  The
    sub-folder is derived from the source folder, so reruns over the same
    input replace the same tables.
    """
    root = spark.conf.get("bazaar.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    tag = uuid.uuid5(uuid.NAMESPACE_URL, source_folder.rstrip("/")).hex[:12]
    return f"{root.rstrip('/')}/bazaar/{tag}"


def lineage_folder(spark: SparkSession, fallback: str) -> str:
    """Fresh folder for intermediate tables written only to cut lineage.

    Taken under the session's checkpoint folder or the cluster's shared
    ``spark.checkpoint.dir`` when there is one, else under ``fallback``.
    """
    root = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or fallback)
    return f"{root.rstrip('/')}/bazaar-lineage/{uuid.uuid4().hex}"


def stored_table(df: DataFrame) -> DataFrame:
    """Write a table once and read it back, for steps that several others build on."""
    spark = df.sparkSession
    path = lineage_folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``target``: ``append`` for loads, ``overwrite`` for rebuilds.

    Rebuilds that readers may see mid-write should use
    :func:`bazaar.sources.published.publish` instead, which never exposes a
    half-written table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def list_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns of a table with their 1-based position and type name."""
    rows = [(table_name, f.name, i, f.dataType.simpleString().lower())
            for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string")


# JSON output keeps null fields and writes timestamps as plain text.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
                "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def json_record(columns) -> F.Column:
    """A JSON object of the given columns, nulls kept, timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row with all columns."""
    return df.select(json_record(df.columns).alias("record"))
