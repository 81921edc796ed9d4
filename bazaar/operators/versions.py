"""Comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows (key, change) that two versions of a table do not share: ``added``, ``removed`` or ``changed``.

    ``key`` is unique and never null in each version.  Columns are compared by name, and null equals null.  Whole rows
    meet in one join on the key, so the comparison shuffles each version once.
    """
    others = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*others).alias("old"))
    new = after.select(key, F.struct(*others).alias("new"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed"))
              .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed")))
    return old.join(new, key, "full").select(key, change.alias("change")).where(F.col("change").isNotNull())
