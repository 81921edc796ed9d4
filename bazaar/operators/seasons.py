"""Daily and monthly revenue against what season and trend let expect, and where delivery time goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up, seconds_between
from bazaar.operators.models import MONEY

LEVEL_DAYS = 28
ANOMALY_FACTOR = 8
# 52 weeks: the same weekday in the same season.
SEASON_DAYS = 364


def revenue_anomalies(rpt: DataFrame, level_days: int = LEVEL_DAYS, factor: float = ANOMALY_FACTOR) -> DataFrame:
    """Each day's revenue, what its season and weekday let expect, and whether it stands out.

    A day's level is the mean revenue of the days up to ``level_days`` before or after it.  The expected revenue is the level
    times the median ratio of revenue to level on the days that lie whole seasons away.  A day stands out if its
    ratio is further from that median than ``factor`` times the middle distance of all days.
    """
    day = F.to_date("ordered_at")
    sums = rpt.where(F.col("ordered_at").isNotNull()).groupBy(day.alias("order_date")).agg(F.sum("total_order_value").alias("revenue"))
    span = sums.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    # From here on there is one row per calendar day, which one task holds for any number of orders.
    number = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    near = Window.orderBy("number").rangeBetween(-level_days, level_days)
    level = F.sum("revenue").over(near).cast("double") / F.count("*").over(near)
    daily = (days.join(sums, "order_date", "left").withColumns({"revenue": F.coalesce("revenue", F.lit(0)).cast(MONEY), "number": number})
             .withColumn("level", level).withColumn("ratio", F.when(F.col("level") != 0, F.col("revenue").cast("double") / F.col("level"))))
    same_season = Window.partitionBy(F.pmod("number", F.lit(SEASON_DAYS)))
    others = F.sort_array(F.transform(F.filter(
        F.collect_list(F.struct("number", "ratio")).over(same_season),
        lambda x: (x["number"] != F.col("number")) & x["ratio"].isNotNull()), lambda x: x["ratio"]))
    middle = F.expr("(others[cast((size(others) - 1) div 2 as int)] + others[cast(size(others) div 2 as int)]) / 2")
    rated = (daily.withColumn("others", others).withColumn("seasonal", F.when(F.size("others") > 0, middle).otherwise(F.lit(1.0)))
             .withColumn("deviation", F.abs(F.col("ratio") - F.col("seasonal"))))
    usual = F.median("deviation").over(Window.partitionBy(F.lit(0)))
    return rated.select("order_date", "revenue",
                        F.when(F.col("level") == 0, F.lit(0.0)).otherwise(F.col("level") * F.col("seasonal")).alias("expected_revenue"),
                        F.coalesce(F.col("deviation") > usual * factor, F.lit(False)).alias("is_anomaly"))


# Order values that the report's checks accept; others would distort a month.
VALUE_RANGE = (0, 50_000)


def revenue_forecast(rpt: DataFrame) -> DataFrame:
    """A forecast of each month's revenue from the months before it, from the thirteenth month to the one after the last.

    It is the mean of two guesses: the average of the last three months, and the same month a year earlier times the
    growth of the last year's months over theirs.  Without a year to compare, the previous month stands in for the second.
    """
    month = F.trunc(F.to_date("ordered_at"), "month")
    placed = rpt.where(F.col("ordered_at").isNotNull())
    value = F.when(F.col("total_order_value").between(*VALUE_RANGE), F.col("total_order_value"))
    sums = placed.groupBy(month.alias("month")).agg(F.sum(value).alias("revenue"))
    span = sums.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = span.select("last", F.explode(F.sequence("first", F.add_months("last", 1), F.expr("interval 1 month"))).alias("month"))
    actual = F.when(F.col("month") <= F.col("last"), F.coalesce("revenue", F.lit(0))).cast(MONEY)
    # One row per calendar month from here on.
    time = Window.orderBy("month")
    year_ago = F.lag("revenue", 12).over(time)
    monthly = months.join(sums, "month", "left").withColumn("actual_revenue", actual).select(
        "month", "actual_revenue", F.col("actual_revenue").cast("double").alias("revenue")).withColumns({
            "year_ago": year_ago, "nth": F.row_number().over(time)}).withColumn(
                "grown", F.when(F.col("year_ago").isNotNull(), F.col("revenue")))
    last_year, quarter = time.rowsBetween(-12, -1), time.rowsBetween(-3, -1)
    before = F.sum("year_ago").over(last_year)
    growth = F.when(before > 0, F.sum("grown").over(last_year) / before)
    season = F.coalesce(F.col("year_ago") * growth, F.lag("revenue").over(time))
    forecast = (season + F.avg("revenue").over(quarter)) / 2
    return monthly.select("month", "actual_revenue", forecast.cast(MONEY).alias("forecast_revenue"), "nth").where("nth > 12").drop("nth")


STAGES = {"approval": ("ordered_at", "approved_at"), "handover": ("approved_at", "shipped_at"), "transit": ("shipped_at", "delivered_at")}


def fulfilment_stage_times(rpt: DataFrame) -> DataFrame:
    """Mean and median hours that delivered orders of each customer state spend in approval, handover and transit.

    Orders whose times are in reverse are counted but left out of the hours.
    """
    spans = F.array(*[F.struct(F.lit(name).alias("stage"), seconds_between(F.col(start), F.col(end)).alias("seconds"))
                      for name, (start, end) in STAGES.items()])
    rows = (rpt.where("is_delivered and customer_state is not null").select("customer_state", F.inline(spans))
            .where(F.col("seconds").isNotNull()))
    forward = F.when(F.col("seconds") >= 0, F.col("seconds"))
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN seconds >= 0 THEN seconds END)")
    return rows.groupBy("customer_state", "stage").agg(
        F.count("*").alias("orders"), F.count_if(F.col("seconds") < 0).alias("reversed"),
        ratio_half_up(F.sum(forward), F.count(forward) * 3600, 1, "decimal(18,1)").alias("avg_hours"),
        ratio_half_up(middle.cast("long"), F.lit(3600), 1, "decimal(18,1)").alias("median_hours"))
