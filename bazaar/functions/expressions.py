"""Built-in column expressions used across the operators.

Rounding is done on exact integers and decimals, never on doubles, so that a
mean that lies exactly on a half rounds the same way on every engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_lower(c: Column | str) -> Column:
    """Outer spaces removed, then lower case (Unicode rules)."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def trim_upper(c: Column | str) -> Column:
    """Outer spaces removed, then upper case (Unicode rules)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def blank_to_null(c: Column) -> Column:
    """Empty or whitespace-only text becomes null; other text is kept as is."""
    return F.when(c.rlike(r"\S"), c)


def ratio_half_up(num: Column, den: Column, places: int, out_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Uses exact integral division of decimals or longs, so a value lying on a
    half never suffers from double rounding.  Null when ``den`` is 0 or either
    side is null.  The result has scale ``places`` and type ``out_type``; with
    ``places`` 0 and no type it is a long.
    """
    abs_num = F.abs(num)
    abs_den = F.abs(den)
    doubled = abs_num * F.lit(2 * 10 ** places) + abs_den
    whole = F.call_function("div", doubled, abs_den * F.lit(2))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    if places == 0 and out_type is None:
        value = signed
    else:
        value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
        if out_type is not None:
            value = value.cast(out_type)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None)).otherwise(value)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds between two times without zone, whatever the session's zone."""
    return F.floor((end - start).cast("interval second").cast("decimal(20,6)"))


def round_half_up(c: Column, places: int, out_type: str) -> Column:
    """Round an exact decimal half away from zero and cast it."""
    return F.round(c, places).cast(out_type)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one that sorts last by all columns in order.

    Text compares by code point and nulls sort first, so exact repeats
    collapse to one row and the choice does not depend on input order.  A
    ``max`` over a struct of all columns is a plain aggregate, so Spark
    combines partial maxima map-side before the shuffle and a hot key never
    lands whole in one task.  The key columns come from the grouping, which tells
    Spark that they are unique, so it can drop joins whose columns nobody uses.
    They are equal within a group, so only the other columns are compared and moved.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys] or cols
    return df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_latest")).select(
        *[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in cols]
    )


def category_label(c: Column, width: int = 20) -> Column:
    """Readable category: underscores to spaces, words capitalised, cut to width."""
    spaced = F.regexp_replace(c, "_", " ")
    return F.when(c.isNull(), F.lit("Unknown")).otherwise(F.substring(F.initcap(spaced), 1, width))


def period_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` text for a year and month number."""
    return F.format_string("%04d-%02d", year, month)


# Display names of the payment types on the overview; other codes show as themselves.
PAYMENT_LABELS = {
    "credit_card": "Credit Card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit Card",
    "not_defined": "Other",
}


# Short codes of the same types, for narrow columns; other codes show as a question mark.
PAYMENT_CODES = {
    "credit_card": "CC",
    "boleto": "BL",
    "voucher": "VC",
    "debit_card": "DC",
    "not_defined": "OT",
}


def _looked_up(names: dict[str, str], c: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), c)


def payment_label(c: Column) -> Column:
    """Readable payment type, falling back to the code itself."""
    return F.coalesce(_looked_up(PAYMENT_LABELS, c), c)


def payment_code(c: Column) -> Column:
    """Two-letter code of a payment type, or ``?``."""
    return F.coalesce(_looked_up(PAYMENT_CODES, c), F.lit("?"))
