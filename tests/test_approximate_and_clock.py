"""Approximate and clock-dependent queries against brute-force answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bazaar.operators import health as H
from bazaar.operators import metrics as M
from bazaar.plans import queries as Q
from tests.rows import ts


def test_delivery_day_quantiles_meet_the_rank_tolerance(spark, data_dir):
    rpt = Q.report(spark, f"{data_dir}/sf0.01")
    days = sorted(r[0] for r in rpt.where(F.col("is_delivered") & F.col("days_to_deliver").isNotNull())
                  .select("days_to_deliver").collect())
    n = len(days)
    got = M.delivery_days_quantiles(rpt).first()
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99)):
        v = got[name]
        assert v in days
        at_most = sum(1 for d in days if d <= v)
        below = sum(1 for d in days if d < v)
        assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, name


def test_quantiles_of_no_rows_are_null(spark):
    empty = spark.createDataFrame([], "is_delivered boolean, days_to_deliver int")
    assert M.delivery_days_quantiles(empty).first()["p50"] is None


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    rpt = Q.report(spark, f"{data_dir}/sf0.1")
    exact = {r["customer_state"]: (r["orders"], r["persons"]) for r in
             rpt.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
             .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("persons"))
             .collect()}
    got = {r["customer_state"]: r for r in M.approx_buyers_by_state(rpt).collect()}
    assert set(got) == set(exact)
    for state, (orders, persons) in exact.items():
        assert got[state]["orders"] == orders
        assert got[state]["buyers"] <= orders
        assert abs(got[state]["buyers"] - persons) <= 0.05 * persons, state


def test_freshness_ages_round_down_and_allow_null_limits(spark):
    thresholds = spark.createDataFrame(
        [("a", "id", 1, 10, 5, True), ("b", "id", 1, 10, None, True), ("a", "id", 1, 10, 1, False),
         ("other", "id", 1, 10, 1, True)],
        "table_name string, grain_column string, min_rows bigint, max_rows bigint, "
        "max_freshness_hours int, is_active boolean")
    a = spark.createDataFrame([(ts("2024-01-01 00:00"),), (ts("2024-01-01 06:30"),)], "t timestamp_ntz")
    b = spark.createDataFrame([(ts("2024-01-02 00:30"),)], "t timestamp_ntz")
    as_of = dt.datetime(2024, 1, 1, 12, 29)
    got = {r["table_name"]: r for r in H.freshness_check(thresholds, {"a": (a, "t"), "b": (b, "t")}, as_of).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["age_hours"] == 5 and got["a"]["fresh"] is True          # 5 h 59 min
    assert got["b"]["age_hours"] == -13 and got["b"]["fresh"] is True        # later than as_of; no limit
