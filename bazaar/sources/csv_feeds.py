"""Typed loading of landed CSV feeds.

Files have one header line and are read by position: header names are
ignored and the table's declared column list applies.  Every field is first
read as text, so blank fields can become null and a malformed or over-long
value can be detected exactly; then each column is cast with ANSI casts,
which fail the job on the first value that does not parse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import blank_to_null
from bazaar.schemas import RAW_SCHEMAS, TEXT_LIMITS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


class MalformedFeedError(ValueError):
    """A landed file holds a value that does not parse or is longer than declared."""


def text_schema(schema: T.StructType) -> T.StructType:
    """All-string schema with the same column names, for the positional read."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV by position as text; doubled quotes unescape to one."""
    return (spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("mode", "FAILFAST").option("multiLine", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", "")
            .schema(text_schema(schema)).csv(path))


def _typed(col: F.Column, name: str, dtype: T.DataType) -> F.Column:
    """Parse text into ``dtype``; text that does not parse raises inside the job.

    The explicit check makes the load fail whatever the session's ANSI
    setting is.
    """
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        parsed = F.to_timestamp_ntz(col, F.lit(TIMESTAMP_FORMAT))
    else:
        parsed = col.try_cast(dtype)
    bad = F.raise_error(F.concat(F.lit(f"malformed {dtype.simpleString()} in {name}: "), col))
    return F.when(col.isNotNull() & parsed.isNull(), bad.cast(dtype)).otherwise(parsed)


def parse_feed(text: DataFrame, schema: T.StructType,
               limits: Mapping[str, int] | None = None) -> DataFrame:
    """Blank fields to null, then cast every column to its declared type.

    A text value longer than its limit is turned into an error raised by
    ``raise_error`` inside the job, so the whole load fails.
    """
    limits = limits or {}
    cols = []
    for f in schema.fields:
        c = blank_to_null(F.col(f.name))
        if f.name in limits:
            c = F.when(F.char_length(c) > limits[f.name],
                       F.raise_error(F.lit(f"value longer than {limits[f.name]} in {f.name}"))
                       ).otherwise(c)
        cols.append(_typed(c, f.name, f.dataType).alias(f.name))
    return text.select(*cols)


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             limits: Mapping[str, int] | None = None) -> DataFrame:
    """Lazily load headered CSV files at ``path`` into ``schema`` (fails on bad values when run)."""
    return parse_feed(read_csv_text(spark, path, schema), schema, limits)


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV with the load's conventions: nulls as empty fields."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        cols.append(c.cast("string").alias(f.name))
    (df.select(*cols).write.mode("errorifexists").option("header", True)
     .option("escape", '"').option("quote", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def _feed_loader(name: str):
    def load(spark: SparkSession, path: str) -> DataFrame:
        return load_csv(spark, path, RAW_SCHEMAS[name], TEXT_LIMITS.get(name))
    load.__name__ = f"load_{name}"
    load.__doc__ = f"Lazily load landed ``{name}`` CSV files with the table's schema and text limits."
    return load


load_orders = _feed_loader("shop_orders")
load_customers = _feed_loader("shop_customers")
load_order_items = _feed_loader("order_lines")
load_order_payments = _feed_loader("order_payments")
load_products = _feed_loader("products")
load_sellers = _feed_loader("sellers")
load_category_translation = _feed_loader("category_translation")
load_demo_orders = _feed_loader("demo_orders")
