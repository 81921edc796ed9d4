"""Helpers for combining single-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row.

    Every frame must be a global aggregate (exactly one row).  They are
    joined on a constant key, so the result is one row and no frame can
    multiply another.
    """
    key = "_one_row"
    out = frames[0].withColumn(key, F.lit(0))
    for f in frames[1:]:
        out = out.join(f.withColumn(key, F.lit(0)), key)
    return out.drop(key)


def left_join_on_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          spread_by: str) -> DataFrame:
    """Left join on a key that may be null on the left, without a null hot spot.

    A plain left join sends every null-key row to the one shuffle partition of
    the null hash.  Here the join key is the pair (key is null, key or
    ``spread_by``): null-key rows carry their own ``spread_by`` value, so they
    spread over all partitions, and their ``True`` flag matches no right row,
    so they come out with nulls on the right exactly as in a left join.
    """
    flag, value = "_key_is_null", "_key_or_spread"
    l = left.withColumns({
        flag: F.col(left_key).isNull(),
        value: F.coalesce(F.col(left_key).cast("string"), F.col(spread_by).cast("string")),
    })
    r = right.where(F.col(right_key).isNotNull()).withColumns({
        flag: F.lit(False), value: F.col(right_key).cast("string"),
    })
    if right_key in left.columns:
        r = r.drop(right_key)
    return l.join(r, [flag, value], "left").drop(flag, value)


def ordered_result(df: DataFrame, *order) -> DataFrame:
    """Sort a small aggregated result in one task.

    For results with one row per value of a categorical key (statuses, tiers,
    months, weekdays...), whose size is bounded by that value domain rather
    than by the data.  The aggregate itself stays parallel; only its few
    output rows move to one partition, which spares the sampling job a
    global ``orderBy`` runs to pick range boundaries.
    """
    return df.repartition(1).sortWithinPartitions(*order)
