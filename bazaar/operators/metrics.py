"""Business metrics over the order report.

Each function takes the report (or a slice of it) and returns a small,
aggregated DataFrame.  Counts of orders are counts of non-null ``order_id``;
revenue is the sum of ``total_order_value``; means and rates are rounded half
away from zero from exact sums, never from doubles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import category_label, payment_code, payment_label, period_label, ratio_half_up
from bazaar.functions.rows import ordered_result, side_by_side

MONEY = "decimal(18,2)"
RATE = "decimal(9,1)"
ALL = "all"


def _is_all(value) -> bool:
    return isinstance(value, str) and value == ALL


def slice_condition(period=ALL, segment=ALL, state=ALL, category=ALL) -> Column:
    """AND of the equality filters whose parameter is not ``'all'``.

    Values are typed literals, never pasted into SQL text, so a quote in a
    value is an ordinary character.  The year compares as a number so that
    Catalyst can prune ``order_year`` partitions.
    """
    cond = F.lit(True)
    if not _is_all(period):
        text = str(period)
        if text.isdigit() and text.isascii() and 1 <= int(text) <= 9999:
            year = int(text)
            # The equivalent purchase-time range lets Parquet skip row groups
            # even where the year is computed rather than a partition column.
            cond = (cond & (F.col("order_year") == F.lit(year))
                    & (F.col("ordered_at") >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")))
            if year < 9999:
                cond = cond & (F.col("ordered_at") < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
        else:
            cond = cond & F.lit(False)
    for column, value in (("customer_segment", segment), ("customer_state", state),
                          ("primary_category", category)):
        if not _is_all(value):
            cond = cond & (F.col(column) == F.lit(value))
    return cond


def order_slice(rpt: DataFrame, period=ALL, segment=ALL, state=ALL, category=ALL) -> DataFrame:
    """Rows of the report matching the four optional filters; a null column matches nothing."""
    cond = slice_condition(period, segment, state, category)
    return rpt.where(cond)


def delivered(rpt: DataFrame) -> DataFrame:
    return rpt.where(F.col("is_delivered"))


def _orders() -> Column:
    return F.count("order_id")


def _revenue(col: str = "total_order_value") -> Column:
    return F.sum(col).cast(MONEY)


def _mean(value: Column, places: int, out_type: str) -> Column:
    # Mean of the non-null values, from the exact sum and count.
    return ratio_half_up(F.sum(value), F.count(value), places, out_type)


def kpi_parts() -> dict[str, Column]:
    """Sums and counts over report rows from which the headline measures follow; parts of groups add up."""
    value = F.when(F.col("is_delivered"), F.col("total_order_value"))
    days = F.when(F.col("is_delivered"), F.col("days_to_deliver"))
    return {
        "orders": _orders(), "value": F.sum(value), "valued": F.count(value), "days": F.sum(days), "timed": F.count(days),
        "delivered": F.count(F.when(F.col("is_delivered"), F.lit(1))),
        "retained": F.count(F.when(F.col("customer_segment") != F.lit("One Time"), F.lit(1))),
    }


def kpi_columns(parts: dict[str, Column] | None = None) -> list[Column]:
    """The six headline measures, from report rows or from given sums of their parts."""
    p = parts or kpi_parts()
    return [
        p["orders"].alias("total_orders"),
        p["value"].cast(MONEY).alias("total_revenue"),
        ratio_half_up(p["value"], p["valued"], 2, MONEY).alias("avg_order_value"),
        ratio_half_up(p["days"], p["timed"], 1, RATE).alias("avg_delivery_days"),
        ratio_half_up(p["delivered"] * 100, p["orders"], 1, RATE).alias("delivery_rate"),
        ratio_half_up(p["retained"] * 100, p["orders"], 1, RATE).alias("retention_rate"),
    ]


def business_kpis(sliced: DataFrame) -> DataFrame:
    """One row of headline figures; revenue, value and days over delivered orders only."""
    return sliced.agg(*kpi_columns())


def revenue_trend(sliced: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month, in time order; empty months absent."""
    return ordered_result(sliced.groupBy("order_year", "order_month_num")
                          .agg(_orders().alias("orders"), _revenue().alias("revenue")),
                          "order_year", "order_month_num")


def segment_breakdown(sliced: DataFrame) -> DataFrame:
    """Orders and revenue per non-null segment, most orders first."""
    return ordered_result(sliced.where(F.col("customer_segment").isNotNull())
                          .groupBy("customer_segment")
                          .agg(_orders().alias("orders"), _revenue().alias("revenue")),
                          F.desc("orders"), F.asc("customer_segment"))


def state_measures(sliced: DataFrame) -> DataFrame:
    days = F.when(F.col("is_delivered"), F.col("days_to_deliver"))
    return (sliced.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(_orders().alias("orders"), _revenue().alias("revenue"),
                 _mean(days, 1, RATE).alias("avg_delivery")))


def top_states(sliced: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the highest revenue; ties to the smaller state."""
    return state_measures(sliced).orderBy(F.desc("revenue"), F.asc("customer_state")).limit(n)


def delivery_breakdown(sliced: DataFrame) -> DataFrame:
    """Orders per speed tier, 'Not Delivered' included, most orders first."""
    return ordered_result(sliced.where(F.col("delivery_speed_tier").isNotNull())
                          .groupBy("delivery_speed_tier").agg(_orders().alias("orders")),
                          F.desc("orders"), F.asc("delivery_speed_tier"))


def payment_breakdown(sliced: DataFrame) -> DataFrame:
    """Orders and revenue per non-null primary payment type, most orders first."""
    return ordered_result(sliced.where(F.col("primary_payment_type").isNotNull())
                          .groupBy("primary_payment_type")
                          .agg(_orders().alias("orders"), _revenue().alias("revenue")),
                          F.desc("orders"), F.asc("primary_payment_type"))


def category_measures(sliced: DataFrame) -> DataFrame:
    return (sliced.where(F.col("primary_category").isNotNull())
            .groupBy("primary_category")
            .agg(_orders().alias("orders"), _revenue().alias("revenue"),
                 _mean(F.col("total_order_value"), 2, MONEY).alias("avg_order_value")))


def top_categories(sliced: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` categories with the highest revenue, with mean order value."""
    return category_measures(sliced).orderBy(F.desc("revenue"), F.asc("primary_category")).limit(n)


def orders_by_weekday(sliced: DataFrame) -> DataFrame:
    """Orders per weekday (0 Sunday to 6 Saturday), in weekday order."""
    return ordered_result(sliced.groupBy("order_day_of_week").agg(_orders().alias("orders")),
                          "order_day_of_week")


# Shares and ranks over already aggregated rows: a handful of groups, so the
# windows below have no partition key by design.


def _whole():
    return Window.partitionBy()


def share_of_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Whole-number percent of the column total, rounded half up."""
    return df.withColumn(
        name, ratio_half_up(F.col(measure) * 100, F.sum(measure).over(_whole()), 0).cast("int")
    )


def percent_of_leader(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Whole-number percent of the largest value of the column, rounded half up."""
    leader = F.max(measure).over(_whole())
    pct = ratio_half_up(F.col(measure) * 100, leader, 0)
    return df.withColumn(name, F.when(leader == 0, F.lit(0)).otherwise(pct).cast("int"))


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order``; for short, already aggregated results."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def payment_share(sliced: DataFrame) -> DataFrame:
    """Each payment type's whole-number percent of all paid orders."""
    return ordered_result(share_of_total(payment_breakdown(sliced), "orders", "share_pct")
                          .select("primary_payment_type", "orders", "share_pct"),
                          F.desc("orders"), F.asc("primary_payment_type"))


def segment_share_of_leader(sliced: DataFrame) -> DataFrame:
    """Each segment's orders as a whole-number percent of the largest segment."""
    return ordered_result(percent_of_leader(segment_breakdown(sliced), "orders", "pct_of_leader")
                          .select("customer_segment", "orders", "pct_of_leader"),
                          F.desc("orders"), F.asc("customer_segment"))


def state_revenue_rank(sliced: DataFrame, n: int = 10) -> DataFrame:
    """Top states with their 1-based rank and revenue as a percent of the leader."""
    ranked = with_rank(top_states(sliced, n), F.desc("revenue"), F.asc("customer_state"))
    return ordered_result(percent_of_leader(ranked, "revenue", "pct_of_leader")
                          .select("customer_state", "revenue", F.col("rank").cast("int").alias("rank"),
                                  "pct_of_leader"), "rank")


# The columns of the report that slice it, and what the slices call them.
SLICE_KEYS = {"order_year": "period", "customer_segment": "segment", "customer_state": "state",
              "primary_category": "category"}


def kpi_cube(rpt: DataFrame) -> DataFrame:
    """Headline figures for every combination of year, segment, state and category.

    The orders are summed once per year, segment, state and category, and only
    those few sums are expanded into the slices.
    """
    measures = ["total_orders", "total_revenue", "avg_order_value", "avg_delivery_days",
                "delivery_rate", "retention_rate"]
    parts = kpi_parts()
    summed = rpt.groupBy(*SLICE_KEYS).agg(*[part.alias(name) for name, part in parts.items()])
    measured = kpi_columns({name: F.coalesce(F.sum(name), F.lit(0)) if name == "orders" else F.sum(name) for name in parts})
    return every_slice(summed, measured, measures)


def every_slice(summed: DataFrame, measured: list, measures: list[str]) -> DataFrame:
    """Figures of all slices from partial ones per year, segment, state and category.

    ``measured`` are the aggregates, named ``measures``.  Cells
    whose group value is null (rather than rolled up) are not slices and are
    dropped.  The all-'all' row comes from a plain aggregate of the same sums,
    which yields a row even for an empty report.
    """
    keys, names = list(SLICE_KEYS), list(SLICE_KEYS.values())
    cube = summed.cube(*keys).agg(*measured, *[F.grouping(k).alias(f"g_{k}") for k in keys])
    keep = ~F.lit(True)
    for k in keys:
        keep = keep | (F.col(f"g_{k}") == 0)
    for k in keys:
        keep = keep & ((F.col(f"g_{k}") == 1) | F.col(k).isNotNull())
    labels = [
        F.when(F.col(f"g_{k}") == 1, F.lit(ALL)).otherwise(F.col(k).cast("string")).alias(out)
        for k, out in zip(keys, names)
    ]
    slices = cube.where(keep).select(*labels, *measures)
    whole = summed.agg(*measured).select(*[F.lit(ALL).alias(n) for n in names], *measures)
    return whole.unionByName(slices)


OVERVIEW_COLUMNS = ("panel", "group_key", "orders", "revenue", "avg_value", "avg_days",
                    "delivery_rate", "retention_rate")


# The grouped panels of the overview: name, group columns, and how many
# groups it shows (None for all).
OVERVIEW_PANELS = (
    ("trend", ("order_year", "order_month_num"), None),
    ("segments", ("customer_segment",), None),
    ("states", ("customer_state",), 10),
    ("delivery", ("delivery_speed_tier",), None),
    ("payments", ("primary_payment_type",), None),
    ("categories", ("primary_category",), 12),
    ("weekdays", ("order_day_of_week",), None),
)


def overview_panels(sliced: DataFrame) -> DataFrame:
    """The seven grouped overview panels from one aggregate over the slice.

    ``groupingSets`` reads the slice once and aggregates every panel's
    groups together; ``grouping_id`` tells the panels apart.  The top-k cut
    of states and categories then runs over the few aggregated rows.
    """
    keys = list(dict.fromkeys(c for _, cols, _ in OVERVIEW_PANELS for c in cols))
    n = len(keys)
    gid_of = {name: sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in cols)
              for name, cols, _ in OVERVIEW_PANELS}
    days = F.when(F.col("is_delivered"), F.col("days_to_deliver"))
    agg = sliced.groupingSets([list(cols) for _, cols, _ in OVERVIEW_PANELS], *keys).agg(
        _orders().alias("orders"), _revenue().alias("revenue"),
        _mean(F.col("total_order_value"), 2, MONEY).alias("avg_value"),
        _mean(days, 1, RATE).alias("avg_days"), F.grouping_id().alias("gid"))
    panel = F.create_map(*[x for name, gid in gid_of.items() for x in (F.lit(gid), F.lit(name))])[F.col("gid")]
    key = F.col("gid")
    group_key = F.lit(None).cast("string")
    for name, cols, _ in OVERVIEW_PANELS:
        text = (period_label(F.col(cols[0]), F.col(cols[1])) if len(cols) == 2
                else F.col(cols[0]).cast("string"))
        group_key = F.when(key == gid_of[name], text).otherwise(group_key)
    rows = agg.select(panel.alias("panel"), group_key.alias("group_key"), "orders", "revenue",
                      "avg_value", "avg_days").where(F.col("group_key").isNotNull())
    limited = {name: k for name, _, k in OVERVIEW_PANELS if k}
    rank = F.row_number().over(Window.partitionBy("panel").orderBy(F.desc("revenue"), F.asc("group_key")))
    limit = F.create_map(*[x for name, k in limited.items() for x in (F.lit(name), F.lit(k))])[F.col("panel")]
    ranked = rows.withColumn("rank_", F.when(F.col("panel").isin(*limited), rank))
    kept = ranked.where(F.col("rank_").isNull() | (F.col("rank_") <= limit))
    p = F.col("panel")
    return kept.select(
        "panel", "group_key", "orders",
        F.when(p.isin("delivery", "weekdays"), F.lit(None)).otherwise(F.col("revenue")).cast(MONEY).alias("revenue"),
        F.when(p == "categories", F.col("avg_value")).cast(MONEY).alias("avg_value"),
        F.when(p == "states", F.col("avg_days")).cast(RATE).alias("avg_days"),
        F.lit(None).cast(RATE).alias("delivery_rate"), F.lit(None).cast(RATE).alias("retention_rate"),
    )


def business_overview(rpt: DataFrame, period=ALL, segment=ALL, state=ALL,
                      category=ALL) -> DataFrame:
    """All eight overview panels of one slice as one long result.

    The slice filter is pushed into the report scan; the headline row is a
    global aggregate (present even for an empty slice) and the seven
    grouped panels come from one grouping-sets aggregate.
    """
    s = order_slice(rpt, period, segment, state, category)
    kpis = business_kpis(s).select(
        F.lit("kpis").alias("panel"), F.lit(None).cast("string").alias("group_key"),
        F.col("total_orders").alias("orders"), F.col("total_revenue").alias("revenue"),
        F.col("avg_order_value").alias("avg_value"), F.col("avg_delivery_days").alias("avg_days"),
        "delivery_rate", "retention_rate",
    )
    params = [F.lit(str(v)).alias(n) for n, v in
              (("period", period), ("segment", segment), ("state", state), ("category", category))]
    return kpis.unionByName(overview_panels(s)).select(*OVERVIEW_COLUMNS, *params)


# ---- daily report -------------------------------------------------------------------------

def _counts_by(df: DataFrame, column: str) -> DataFrame:
    return ordered_result(df.groupBy(column).agg(F.count(F.lit(1)).alias("count")),
                          F.desc("count"), F.asc_nulls_first(column))


def status_counts(rpt: DataFrame) -> DataFrame:
    """Rows per status, null status its own group, most first."""
    return _counts_by(rpt, "order_status")


def delivered_tier_counts(rpt: DataFrame) -> DataFrame:
    """Delivered rows per speed tier, most first."""
    return _counts_by(delivered(rpt), "delivery_speed_tier")


def segment_counts(rpt: DataFrame) -> DataFrame:
    """Rows per segment, null segment its own group, most first."""
    return _counts_by(rpt, "customer_segment")


def payment_counts(rpt: DataFrame) -> DataFrame:
    """Rows per primary payment type, null its own group, most first."""
    return _counts_by(rpt, "primary_payment_type")


def delivered_totals(rpt: DataFrame) -> DataFrame:
    """Delivered revenue, mean value and mean days; a missing value shows as zero."""
    d = delivered(rpt)
    return d.agg(
        F.coalesce(_revenue(), F.lit(0).cast(MONEY)).alias("delivered_revenue"),
        F.coalesce(_mean(F.col("total_order_value"), 2, MONEY), F.lit(0).cast(MONEY))
        .alias("avg_order_value"),
        F.coalesce(_mean(F.col("days_to_deliver"), 1, RATE), F.lit(0).cast(RATE))
        .alias("avg_delivery_days"),
    )


# The daily report's count lists: output name, column, and whether only
# delivered orders count.
DAILY_COUNT_LISTS = (
    ("status_counts", "order_status", False),
    ("tier_counts", "delivery_speed_tier", True),
    ("segment_counts", "customer_segment", False),
    ("payment_counts", "primary_payment_type", False),
)


def count_lists(rpt: DataFrame) -> DataFrame:
    """One row with a ``(value, count)`` array per daily count list.

    A single ``groupingSets`` aggregate counts all four columns in one pass;
    each array is then built from that column's groups (as many as the column
    has distinct values), most frequent first, ties by value with null first.
    """
    cols = [c for _, c, _ in DAILY_COUNT_LISTS]
    n = len(cols)
    grouped = rpt.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_delivered")).alias("delivered_rows"),
        F.grouping_id().alias("gid"))
    lists = []
    for name, col, delivered_only in DAILY_COUNT_LISTS:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c != col)
        count = F.col("delivered_rows") if delivered_only else F.col("rows")
        entry = F.when((F.col("gid") == gid) & (count > 0), F.struct(
            (-count).alias("neg"), F.col(col).cast("string").alias("value"), count.alias("count")))
        ordered = F.sort_array(F.collect_list(entry))
        lists.append(F.transform(ordered, lambda p: F.struct(
            p["value"].alias("value"), p["count"].alias("count"))).alias(name))
    return grouped.agg(*lists)


def daily_report_stats(rpt: DataFrame, checks: DataFrame) -> DataFrame:
    """The daily report's statistics in one row; ``checks`` are suite results.

    Three passes over the report: one global aggregate for the counters and
    delivered totals, one grouping-sets aggregate for the four count lists,
    and the suite's own aggregate behind ``checks``.
    """
    value = F.when(F.col("is_delivered"), F.col("total_order_value"))
    days = F.when(F.col("is_delivered"), F.col("days_to_deliver"))
    head = rpt.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        F.coalesce(F.sum(value).cast(MONEY), F.lit(0).cast(MONEY)).alias("delivered_revenue"),
        F.coalesce(_mean(value, 2, MONEY), F.lit(0).cast(MONEY)).alias("avg_order_value"),
        F.coalesce(_mean(days, 1, RATE), F.lit(0).cast(RATE)).alias("avg_delivery_days"),
        F.max("ordered_at").alias("latest_order_at"),
    )
    verdicts = checks.agg(F.count_if(F.col("success")).cast("int").alias("checks_passed"),
                          F.count(F.lit(1)).cast("int").alias("checks_total"))
    row = side_by_side(head, count_lists(rpt), verdicts)
    return row.select(
        "total_orders", "null_order_ids", "null_customer_ids", "delivered_revenue", "avg_order_value",
        "avg_delivery_days", "latest_order_at", "status_counts", "tier_counts", "segment_counts",
        "payment_counts", "checks_passed", "checks_total",
        (F.col("null_order_ids") > 0).alias("has_issues"),
    )


# ---- insights -------------------------------------------------------------------------------

def segment_revenue(rpt: DataFrame) -> DataFrame:
    """Orders and revenue per segment (null kept), largest revenue first."""
    return ordered_result(rpt.groupBy("customer_segment")
                          .agg(_orders().alias("orders"), _revenue().alias("revenue")),
                          F.desc("revenue"), F.asc_nulls_first("customer_segment"))


def state_delivery_days(rpt: DataFrame) -> DataFrame:
    return (delivered(rpt).groupBy("customer_state")
            .agg(_mean(F.col("days_to_deliver"), 1, RATE).alias("avg_days"),
                 _orders().alias("orders")))


def fastest_states(rpt: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the lowest rounded mean delivery days (null state kept)."""
    return (state_delivery_days(rpt)
            .orderBy(F.asc_nulls_last("avg_days"), F.asc_nulls_last("customer_state")).limit(n))


def slowest_states(rpt: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the highest rounded mean delivery days (null state kept)."""
    return (state_delivery_days(rpt)
            .orderBy(F.desc_nulls_last("avg_days"), F.asc_nulls_last("customer_state")).limit(n))


def value_by_delivery_speed(rpt: DataFrame) -> DataFrame:
    """Mean order value and orders per speed tier over delivered orders."""
    return (delivered(rpt).groupBy("delivery_speed_tier")
            .agg(_mean(F.col("total_order_value"), 2, MONEY).alias("avg_value"),
                 _orders().alias("orders")))


def busiest_weekdays(rpt: DataFrame) -> DataFrame:
    """Orders per weekday, busiest first."""
    return ordered_result(rpt.groupBy("order_day_of_week").agg(_orders().alias("orders")),
                          F.desc("orders"), F.asc("order_day_of_week"))


def payment_revenue(rpt: DataFrame) -> DataFrame:
    """Orders and revenue per payment type (null kept), largest revenue first."""
    return ordered_result(rpt.groupBy("primary_payment_type")
                          .agg(_orders().alias("orders"), _revenue().alias("revenue")),
                          F.desc("revenue"), F.asc_nulls_first("primary_payment_type"))


def repeat_revenue_share(rpt: DataFrame) -> DataFrame:
    """Revenue of repeat ('Repeat' and 'Loyal') against one-time customers, with shares."""
    seg = F.col("customer_segment")
    is_repeat = seg.isin("Repeat", "Loyal")
    is_once = seg == F.lit("One Time")
    sums = rpt.agg(
        F.coalesce(F.sum(F.when(is_repeat, F.col("total_order_value"))), F.lit(0)).cast(MONEY).alias("repeat"),
        F.coalesce(F.sum(F.when(is_once, F.col("total_order_value"))), F.lit(0)).cast(MONEY).alias("one_time"),
    )
    total = F.col("repeat") + F.col("one_time")
    rows = sums.select(F.inline(F.array(
        F.struct(F.lit("repeat").alias("customer_type"), F.col("repeat").alias("revenue"),
                 ratio_half_up(F.col("repeat") * 100, total, 1, RATE).alias("share_pct")),
        F.struct(F.lit("one_time").alias("customer_type"), F.col("one_time").alias("revenue"),
                 ratio_half_up(F.col("one_time") * 100, total, 1, RATE).alias("share_pct")),
    )))
    return rows


def category_display_labels(rpt: DataFrame, width: int = 20) -> DataFrame:
    """One row per distinct primary category (null included) with its readable label."""
    return (rpt.select("primary_category").distinct()
            .select("primary_category", category_label(F.col("primary_category"), width).alias("label")))


def insight_findings(rpt: DataFrame) -> DataFrame:
    """The findings of the insights run in one table; measures that a finding lacks are null."""
    found = {
        "segments": (segment_revenue(rpt), "customer_segment", ("orders", "revenue")),
        "fastest_states": (fastest_states(rpt), "customer_state", ("orders", "avg_days")),
        "slowest_states": (slowest_states(rpt), "customer_state", ("orders", "avg_days")),
        "delivery_speed": (value_by_delivery_speed(rpt), "delivery_speed_tier", ("orders", "avg_value")),
        "weekdays": (busiest_weekdays(rpt), "order_day_of_week", ("orders",)),
        "payments": (payment_revenue(rpt), "primary_payment_type", ("orders", "revenue")),
        "repeat_share": (repeat_revenue_share(rpt), "customer_type", ("revenue", "share_pct")),
    }
    types = {"orders": "bigint", "revenue": MONEY, "avg_value": MONEY, "avg_days": RATE, "share_pct": RATE}
    return reduce(DataFrame.unionAll, [
        rows.select(F.lit(name).alias("finding"), F.col(group).cast("string").alias("group_key"),
                    *[(F.col(c) if c in measures else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for name, (rows, group, measures) in found.items()])


def payment_display_labels(rpt: DataFrame) -> DataFrame:
    """One row per distinct primary payment type with its readable name and short code."""
    kind = F.col("primary_payment_type")
    return (rpt.where(kind.isNotNull()).select(kind).distinct()
            .select(kind, payment_label(kind).alias("label"), payment_code(kind).alias("short_label")))


def category_monthly_trend(rpt: DataFrame) -> DataFrame:
    """Orders, revenue and delivered orders per category and calendar month."""
    return (rpt.where(F.col("primary_category").isNotNull())
            .groupBy("primary_category", "order_year", "order_month_num")
            .agg(_orders().alias("orders"), _revenue().alias("revenue"),
                 F.count_if(F.col("is_delivered")).alias("delivered_orders")))


def state_month_late_share(rpt: DataFrame) -> DataFrame:
    """Late-delivery share per state and month over delivered orders."""
    d = delivered(rpt).where(F.col("customer_state").isNotNull())
    agg = d.groupBy("customer_state", "order_year", "order_month_num").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("delivery_status") == F.lit("Late")).alias("late"),
    )
    return agg.withColumn("late_pct", ratio_half_up(F.col("late") * 100, F.col("delivered"), 1, RATE))


def cohort_retention(rpt: DataFrame) -> DataFrame:
    """Share of each first-purchase month's persons active in each later month.

    Orders collapse to distinct (person, month) pairs first, so a very active
    person contributes one row per month; the cohort of each person is the
    least of those months.  Everything after is counts over small groups.
    """
    month_index = F.year("ordered_at") * 12 + F.month("ordered_at") - 1
    person_months = (rpt.where(F.col("customer_unique_id").isNotNull())
                     .select("customer_unique_id", month_index.alias("m")).distinct())
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    active = (person_months.join(cohorts, "customer_unique_id")
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_persons")))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    label = period_label(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return active.join(sizes, "cohort").select(
        label.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"),
        "cohort_size", "active_persons",
        ratio_half_up(F.col("active_persons") * 100, F.col("cohort_size"), 1, RATE).alias("active_pct"),
    )


def seller_delivery_performance(items: DataFrame, rpt: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late share, mean days and item revenue of those orders.

    Items first collapse to one row per (seller, order), then meet the
    delivered orders on ``order_id``; the per-seller totals are plain
    aggregates, so the seller with a tenth of all items is combined map-side.
    """
    pairs = (items.where(F.col("seller_id").isNotNull())
             .groupBy("seller_id", "order_id")
             .agg(F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("item_revenue")))
    done = delivered(rpt).select("order_id", "delivery_status", "days_to_deliver")
    joined = pairs.join(done, "order_id")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivery_status") == F.lit("Late")).alias("late_orders"),
        _mean(F.col("days_to_deliver"), 1, RATE).alias("avg_days"),
        F.sum("item_revenue").cast(MONEY).alias("item_revenue"),
    )
    return agg.select(
        "seller_id", "delivered_orders", "late_orders",
        ratio_half_up(F.col("late_orders") * 100, F.col("delivered_orders"), 1, RATE).alias("late_pct"),
        "avg_days", "item_revenue",
    )


def delivery_days_quantiles(rpt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p95 and p99 of delivery days over delivered orders.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    work is one pass with no shuffle of rows; with ``accuracy`` 10,000 the
    rank error is at most 0.01 % of the rows, and every answer is a value
    that occurs in the data.
    """
    d = delivered(rpt).where(F.col("days_to_deliver").isNotNull())
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.95, 0.99], accuracy)
    return d.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])]
    )


def approx_buyers_by_state(rpt: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and an estimate of distinct persons per customer state.

    A HyperLogLog++ sketch per state replaces an exact distinct count, which
    would need every (state, person) pair shuffled; the estimate is capped at
    the exact row count, which it can never truly exceed.
    """
    agg = (rpt.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")))
    return agg.select("customer_state", "orders", F.least("buyers", "orders").alias("buyers"))


def seller_state_flows(items: DataFrame, sellers: DataFrame, rpt: DataFrame) -> DataFrame:
    """Delivered orders, items, item revenue and mean delivery days per (seller state, customer state).

    Items first collapse to one row per (seller, order), so the seller with a
    tenth of all items meets the seller table once per order, not once per
    item; an order shipped by two sellers of one state counts once for that
    pair.  Only pairs with both states known are reported.
    """
    per_seller_order = (items.where(F.col("seller_id").isNotNull())
                        .groupBy("seller_id", "order_id")
                        .agg(F.count(F.lit(1)).alias("items"),
                             F.sum(F.coalesce(F.col("price"), F.lit(0))).alias("item_revenue")))
    located = per_seller_order.join(sellers.select("seller_id", "seller_state"), "seller_id")
    done = delivered(rpt).select("order_id", "customer_state", "days_to_deliver")
    per_pair_order = (located.join(done, "order_id")
                      .where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
                      .groupBy("seller_state", "customer_state", "order_id")
                      .agg(F.sum("items").alias("items"), F.sum("item_revenue").alias("item_revenue"),
                           F.max("days_to_deliver").alias("days_to_deliver")))
    return per_pair_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("item_revenue").cast(MONEY).alias("item_revenue"),
        _mean(F.col("days_to_deliver"), 1, RATE).alias("avg_days"),
    )


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Payments, paid orders, value and mean value per payment type and installment count.

    Distinct orders come from a two-level aggregate (first per type,
    installments and order), which combines map-side like the totals.
    """
    per_order = payments.groupBy("payment_type", "payment_installments", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).alias("value"))
    return per_order.groupBy("payment_type", "payment_installments").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast(MONEY).alias("total_value"),
        ratio_half_up(F.sum("value"), F.sum("payments"), 2, MONEY).alias("avg_payment_value"),
    )
