"""Declarative data-quality checks compiled to Spark aggregates.

A suite is a list of :class:`Check` objects.  :func:`validate` evaluates all
of them in one aggregate over the table (plus one grouped aggregate per
uniqueness check) and returns one row per check:
``(check, column, success, observed, element_count, unexpected_count)``.
Nothing is collected; only the final verdict row of a gate reaches the driver.

Result rules: bounds are inclusive; set, range and uniqueness checks ignore
nulls; ``mostly`` is the least passing share of the non-null values (a check
with no non-null values passes); a null mean fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up
from bazaar.schemas import DEMO_STATUSES, ORDER_STATUSES, PAYMENT_TYPES, SEGMENTS, SPEED_TIERS

RESULT_COLUMNS = ("check", "column", "success", "observed", "element_count", "unexpected_count")


@dataclass(frozen=True)
class Check:
    """One expectation: its kind, column and parameters."""

    kind: str
    column: str | None = None
    low: float | int | None = None
    high: float | int | None = None
    values: tuple = field(default_factory=tuple)
    mostly: float = 1.0


def expect_not_null(column: str) -> Check:
    return Check("not_null", column)


def expect_unique(column: str) -> Check:
    return Check("unique", column)


def expect_in_set(column: str, values: Sequence, mostly: float = 1.0) -> Check:
    return Check("in_set", column, values=tuple(values), mostly=mostly)


def expect_between(column: str, low, high, mostly: float = 1.0) -> Check:
    return Check("between", column, low=low, high=high, mostly=mostly)


def expect_mean_between(column: str, low, high) -> Check:
    return Check("mean_between", column, low=low, high=high)


def expect_row_count_between(low, high) -> Check:
    return Check("row_count_between", None, low=low, high=high)


def _lit(v) -> Column:
    return F.lit(Decimal(str(v)) if isinstance(v, float) else v)


def _result(check: Check, success: Column, observed: Column, elements: Column,
            unexpected: Column) -> Column:
    return F.struct(
        F.lit(check.kind).alias("check"), F.lit(check.column).cast("string").alias("column"),
        success.alias("success"), observed.cast("double").alias("observed"),
        elements.cast("bigint").alias("element_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
    )


def _share_ok(elements: Column, unexpected: Column, mostly: float) -> Column:
    # passing / elements >= mostly, in exact decimals; no elements passes.
    passing = elements - unexpected
    return (elements == 0) | (passing >= F.lit(Decimal(str(mostly))) * elements)


def _ratio(unexpected: Column, elements: Column) -> Column:
    return F.when(elements == 0, F.lit(0.0)).otherwise(
        unexpected.cast("double") / elements.cast("double"))


def _check_expr(check: Check) -> Column:
    """Aggregate expression yielding the result struct of one non-grouped check."""
    rows = F.count(F.lit(1))
    if check.kind == "row_count_between":
        ok = rows.between(_lit(check.low), _lit(check.high))
        return _result(check, ok, rows, rows, F.lit(0))
    c = F.col(check.column)
    if check.kind == "not_null":
        nulls = F.count_if(c.isNull())
        return _result(check, nulls == 0, _ratio(nulls, rows), rows, nulls)
    elements = F.count(c)
    if check.kind == "in_set":
        bad = F.count_if(c.isNotNull() & ~c.isin(*check.values))
    elif check.kind == "between":
        bad = F.count_if(c.isNotNull() & ~c.between(_lit(check.low), _lit(check.high)))
    elif check.kind == "mean_between":
        total = F.sum(c)
        ok = F.coalesce(
            (total >= _lit(check.low) * elements) & (total <= _lit(check.high) * elements)
            & (elements > 0), F.lit(False))
        mean = F.try_divide(total.cast("double"), elements.cast("double"))
        return _result(check, ok, mean, elements, F.lit(0))
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return _result(check, _share_ok(elements, bad, check.mostly), _ratio(bad, elements), elements, bad)


def _unique_result(df: DataFrame, check: Check) -> DataFrame:
    # Rows whose non-null value occurs more than once; one shuffle on the value.
    per_value = df.where(F.col(check.column).isNotNull()).groupBy(check.column).agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("elements"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("unexpected"))
    return agg.select(_result(check, F.col("unexpected") == 0, F.col("unexpected"),
                              F.col("elements"), F.col("unexpected")).alias("r")).select("r.*")


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check; one result row per check (grouped checks come last)."""
    indexed = list(enumerate(checks))
    plain = [(i, c) for i, c in indexed if c.kind != "unique"]
    parts = []
    if plain:
        exprs = [F.struct(F.lit(i).alias("i"), _check_expr(c).alias("r")) for i, c in plain]
        parts.append(df.agg(F.array(*exprs).alias("rs")).select(F.inline("rs"))
                     .select("i", "r.*"))
    for i, c in indexed:
        if c.kind == "unique":
            parts.append(_unique_result(df, c).select(F.lit(i).alias("i"), *RESULT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RESULT_COLUMNS)


def report_suite() -> list[Check]:
    """The thirteen checks the order report must pass before it is published."""
    return [
        expect_row_count_between(90_000, 250_000),
        expect_not_null("order_id"),
        expect_not_null("customer_id"),
        expect_not_null("order_status"),
        expect_not_null("ordered_at"),
        expect_in_set("order_status", ORDER_STATUSES),
        expect_between("total_order_value", 0, 50_000),
        expect_mean_between("total_order_value", 50, 500),
        expect_in_set("delivery_speed_tier", SPEED_TIERS),
        expect_between("days_to_deliver", 0, 365, mostly=0.95),
        expect_in_set("customer_segment", SEGMENTS, mostly=0.95),
        expect_in_set("primary_payment_type", PAYMENT_TYPES, mostly=0.95),
        expect_between("total_payment_value", 0, 50_000),
    ]


def demo_suite() -> list[Check]:
    """The six reporting checks of the small shop's fact table."""
    return [
        expect_not_null("order_id"),
        expect_unique("order_id"),
        expect_not_null("customer_name"),
        expect_in_set("status", DEMO_STATUSES),
        expect_between("order_amount", 0, 10_000),
        expect_row_count_between(1, 10_000),
    ]


def demo_gate_suite() -> list[Check]:
    """The four checks that gate publishing the small shop's fact table."""
    return [
        expect_not_null("order_id"),
        expect_unique("order_id"),
        expect_in_set("status", DEMO_STATUSES),
        expect_between("order_amount", 0, 10_000),
    ]


def validation_summary(results: DataFrame) -> DataFrame:
    """Passed, failed and total checks and whether all passed."""
    return results.agg(
        F.count_if(F.col("success")).cast("int").alias("passed"),
        F.count_if(~F.col("success")).cast("int").alias("failed"),
        F.count(F.lit(1)).cast("int").alias("total"),
    ).withColumn("success", F.col("failed") == 0)


class QualityGateError(RuntimeError):
    """Raised when a suite has failing checks and downstream work must stop."""


def quality_gate(results: DataFrame) -> tuple[int, int]:
    """Return ``(passed, total)``, or raise :class:`QualityGateError` on any failure."""
    row = validation_summary(results).first()
    if row["failed"]:
        raise QualityGateError(f"{row['failed']} of {row['total']} checks failed")
    return row["passed"], row["total"]


def quality_score(results: DataFrame) -> DataFrame:
    """Score out of 100 with red (failed), yellow (passed with unexpected rows) and green."""
    passed = F.count_if(F.col("success"))
    total = F.count(F.lit(1))
    return results.agg(
        F.when(total == 0, F.lit(0)).otherwise(
            F.call_function("div", passed * 100, total)).cast("int").alias("score"),
        F.count_if(~F.col("success")).cast("int").alias("red"),
        F.count_if(F.col("success") & (F.col("unexpected_count") > 0)).cast("int").alias("yellow"),
        F.count_if(F.col("success") & (F.col("unexpected_count") == 0)).cast("int").alias("green"),
    )


def quality_counters(rpt: DataFrame) -> DataFrame:
    """Fused counters of the order report in one scan."""
    status = F.col("order_status")
    value = F.col("total_order_value")
    return rpt.agg(
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("ordered_at").isNull()).alias("null_dates"),
        F.count_if(value < 0).alias("negative_values"),
        F.count_if(status.isNotNull() & ~status.isin(*ORDER_STATUSES)).alias("invalid_statuses"),
        F.count_if(value == 0).alias("zero_values"),
    )


def _verdicts(row: DataFrame, items: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), ok.alias("passed"), obs.cast("bigint").alias("observed"))
        for name, ok, obs in items
    ])))


def quality_checklist(counters: DataFrame, low: int = 90_000, high: int = 250_000,
                      zero_limit: int = 1000) -> DataFrame:
    """Seven pass or fail verdicts drawn from :func:`quality_counters`."""
    c = F.col
    return _verdicts(counters, [
        ("volume", c("total_orders").between(low, high), c("total_orders")),
        ("order_ids_not_null", c("null_order_ids") == 0, c("null_order_ids")),
        ("customers_not_null", c("null_customers") == 0, c("null_customers")),
        ("dates_not_null", c("null_dates") == 0, c("null_dates")),
        ("no_negative_values", c("negative_values") == 0, c("negative_values")),
        ("statuses_valid", c("invalid_statuses") == 0, c("invalid_statuses")),
        ("few_zero_values", c("zero_values") < zero_limit, c("zero_values")),
    ])


def console_checklist(rpt: DataFrame, min_rows: int = 90_000) -> DataFrame:
    """Five verdicts of the health console: a volume floor and four zero counters."""
    counts = rpt.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("ids"),
        F.count_if(F.col("customer_id").isNull()).alias("customers"),
        F.count_if(F.col("ordered_at").isNull()).alias("dates"),
        F.count_if(F.col("total_order_value") < 0).alias("negative"),
    )
    c = F.col
    return _verdicts(counts, [
        ("min_volume", c("rows") >= min_rows, c("rows")),
        ("order_ids_not_null", c("ids") == 0, c("ids")),
        ("customers_not_null", c("customers") == 0, c("customers")),
        ("dates_not_null", c("dates") == 0, c("dates")),
        ("no_negative_values", c("negative") == 0, c("negative")),
    ])


def demo_quality_counters(facts: DataFrame) -> DataFrame:
    """Missing ids and names, negative amounts and invalid statuses (null is invalid)."""
    status = F.col("status")
    return facts.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("customer_name").isNull()).alias("null_customer_names"),
        F.count_if(F.col("order_amount") < 0).alias("negative_amounts"),
        F.count_if(~F.coalesce(status.isin(*DEMO_STATUSES), F.lit(False))).alias("invalid_statuses"),
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count per listed column, with the table's row count."""
    row = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col("total_rows").alias("total_rows"))
        for i, c in enumerate(columns)
    ])))


REPORT_CRITICAL_COLUMNS = ("order_id", "customer_id", "order_status", "ordered_at", "total_order_value")


def value_anomalies(rpt: DataFrame) -> DataFrame:
    """Orders with a negative or zero value, or freight above the value, with the reason."""
    value = F.col("total_order_value")
    freight = F.col("total_freight")
    reason = (F.when(value < 0, F.lit("negative_value"))
              .when(value == 0, F.lit("zero_value"))
              .when(freight > value, F.lit("freight_above_value")))
    return (rpt.select("order_id", "total_order_value", "total_freight", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def value_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency and share of every value (null included) of each listed column.

    The columns are unpivoted into (column_name, value) pairs and counted in
    one aggregate; shares divide by the table's row count.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])))
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    # Each column's counts add up to the table's rows; a window over the few
    # aggregated rows of one column gives that total without another scan.
    rows = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "value", "count",
        ratio_half_up(F.col("count") * 100, rows, 2, "decimal(9,2)").alias("share_pct"),
    )


DISTRIBUTION_COLUMNS = ("order_status", "delivery_speed_tier", "customer_segment", "primary_payment_type")


def delivery_time_profile(rpt: DataFrame) -> DataFrame:
    """Mean and maximum delivery days over delivered orders with a delivery time."""
    d = rpt.where(F.col("is_delivered") & F.col("days_to_deliver").isNotNull())
    return d.agg(
        F.count(F.lit(1)).alias("orders"),
        ratio_half_up(F.sum("days_to_deliver"), F.count(F.lit(1)), 1, "decimal(9,1)").alias("avg_days"),
        F.max("days_to_deliver").alias("max_days"),
    )
