"""Metric, quality and health rules on small hand-built inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.functions import category_label
from bazaar.operators import demo as D
from bazaar.operators import health as H
from bazaar.operators import metrics as M
from bazaar.operators import quality as Q
from bazaar.plans import queries as QQ
from bazaar.schemas import RUN_LOG
from tests.rows import ts


def test_slice_matches_exactly_and_empty_slice_gives_null_kpis(spark, data_dir):
    rpt = QQ.report(spark, f"{data_dir}/sf0.001")
    none = M.business_kpis(M.order_slice(rpt, state="S'P"))
    row = none.first()
    assert row["total_orders"] == 0 and row["total_revenue"] is None and row["delivery_rate"] is None
    overview = M.business_overview(rpt, state="S'P").collect()
    assert [r["panel"] for r in overview] == ["kpis"] and overview[0]["state"] == "S'P"
    year = rpt.select("order_year").first()[0]
    assert M.order_slice(rpt, period=str(year)).count() == rpt.where(F.col("order_year") == year).count()
    assert M.order_slice(rpt, period="not a year").count() == 0


def test_overview_equals_its_panels(spark, data_dir):
    rpt = QQ.report(spark, f"{data_dir}/sf0.001")
    long = M.business_overview(rpt)
    kpis = M.business_kpis(rpt).first()
    k = long.where(F.col("panel") == "kpis").first()
    assert (k["orders"], k["revenue"], k["avg_days"]) == (
        kpis["total_orders"], kpis["total_revenue"], kpis["avg_delivery_days"])
    states = {r["group_key"]: r["revenue"] for r in long.where(F.col("panel") == "states").collect()}
    assert states == {r["customer_state"]: r["revenue"] for r in M.top_states(rpt).collect()}
    weekdays = long.where(F.col("panel") == "weekdays").count()
    assert weekdays == M.orders_by_weekday(rpt).count()


def test_null_segment_counts_only_in_retention_denominator(spark):
    rpt = spark.createDataFrame(
        [("a", "Repeat", True, 5, Decimal("10.00")), ("b", None, False, None, Decimal("20.00")),
         ("c", "One Time", True, 3, Decimal("30.00"))],
        "order_id string, customer_segment string, is_delivered boolean, days_to_deliver int, "
        "total_order_value decimal(18,2)")
    k = M.business_kpis(rpt).first()
    assert k["retention_rate"] == Decimal("33.3") and k["delivery_rate"] == Decimal("66.7")
    assert k["total_revenue"] == Decimal("40.00") and k["avg_delivery_days"] == Decimal("4.0")
    assert M.segment_breakdown(rpt).count() == 2
    assert M.segment_counts(rpt).count() == 3


def test_top_k_ties_break_on_the_key(spark):
    rows = [(f"S{i:02d}", Decimal("100.00"), True, 1) for i in range(12)]
    rpt = spark.createDataFrame(rows, "customer_state string, total_order_value decimal(18,2), "
                                      "is_delivered boolean, days_to_deliver int").withColumn("order_id", F.lit("x"))
    top = [r["customer_state"] for r in M.top_states(rpt).collect()]
    assert top == [f"S{i:02d}" for i in range(10)]


def _values(spark, good: int, bad: int, nulls: int):
    rows = [(1,)] * good + [(999,)] * bad + [(None,)] * nulls
    return spark.createDataFrame(rows, "v int")


def test_mostly_tolerance_passes_five_and_fails_six_bad_in_a_hundred(spark):
    check = [Q.expect_between("v", 0, 10, mostly=0.95)]
    ok = Q.validate(_values(spark, 95, 5, 7), check).first()
    bad = Q.validate(_values(spark, 94, 6, 7), check).first()
    assert ok["success"] and not bad["success"]
    assert ok["element_count"] == 100 and ok["unexpected_count"] == 5 and ok["observed"] == 0.05
    in_set = Q.validate(_values(spark, 95, 5, 0), [Q.expect_in_set("v", [1], mostly=0.95)]).first()
    assert in_set["success"]


def test_check_results_for_each_kind(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, "c")], "k int, s string")
    res = {(r["check"], r["column"]): r for r in Q.validate(df, [
        Q.expect_not_null("s"), Q.expect_unique("k"), Q.expect_row_count_between(1, 3),
        Q.expect_mean_between("k", 1, 2), Q.expect_in_set("s", ["a", "b"])]).collect()}
    assert res[("not_null", "s")]["unexpected_count"] == 1 and not res[("not_null", "s")]["success"]
    u = res[("unique", "k")]
    assert (u["element_count"], u["unexpected_count"], u["observed"], u["success"]) == (3, 2, 2.0, False)
    assert not res[("row_count_between", None)]["success"]
    assert res[("mean_between", "k")]["success"] and res[("mean_between", "k")]["unexpected_count"] == 0
    assert res[("in_set", "s")]["unexpected_count"] == 1
    empty = Q.validate(df.where("false"), [Q.expect_mean_between("k", 0, 1), Q.expect_in_set("s", ["a"])])
    got = {r["check"]: r["success"] for r in empty.collect()}
    assert got == {"mean_between": False, "in_set": True}


def test_gate_raises_and_summary_counts(spark):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    results = Q.validate(df, [Q.expect_unique("k"), Q.expect_not_null("k")])
    s = Q.validation_summary(results).first()
    assert (s["passed"], s["failed"], s["total"], s["success"]) == (1, 1, 2, False)
    try:
        Q.quality_gate(results)
        raise AssertionError("gate did not stop")
    except Q.QualityGateError:
        pass
    score = Q.quality_score(results).first()
    assert (score["score"], score["red"], score["yellow"], score["green"]) == (50, 1, 0, 1)


def test_zero_value_limit_in_checklist(spark):
    def counters(zero):
        return spark.createDataFrame([(100_000, 0, 0, 0, 0, 0, zero)],
                                     "total_orders bigint, null_order_ids bigint, null_customers bigint, "
                                     "null_dates bigint, negative_values bigint, invalid_statuses bigint, "
                                     "zero_values bigint")
    def verdict(zero):
        return {r["check"]: r["passed"] for r in Q.quality_checklist(counters(zero)).collect()}
    assert verdict(999)["few_zero_values"] and not verdict(1000)["few_zero_values"]
    assert verdict(0)["volume"]


def test_null_status_counts_differ_between_report_and_shop_counters(spark):
    rpt = spark.createDataFrame([("a", None, Decimal("1.00")), ("b", "lost", Decimal("1.00"))],
                                "order_id string, order_status string, total_order_value decimal(18,2)")
    rpt = rpt.withColumn("customer_id", F.lit("c")).withColumn("ordered_at", F.lit(ts("2023-01-01 00:00")))
    assert Q.quality_counters(rpt).first()["invalid_statuses"] == 1
    facts = spark.createDataFrame([(1, None, "n", Decimal("1.00")), (2, "lost", None, Decimal("-1.00"))],
                                  "order_id bigint, status string, customer_name string, order_amount decimal(10,2)")
    c = Q.demo_quality_counters(facts).first()
    assert (c["invalid_statuses"], c["null_customer_names"], c["negative_amounts"]) == (2, 1, 1)


def test_missing_table_and_empty_run_log(spark):
    present = spark.createDataFrame([(1,)], "order_id int")
    inv = {r["table_name"]: r for r in H.table_inventory(
        {"shop_orders": present, "rpt_orders": None},
        {"shop_orders": "Ingestion", "rpt_orders": "Analytics Layer"}).collect()}
    assert inv["rpt_orders"]["row_count"] == 0 and inv["rpt_orders"]["healthy"] is False
    layers = {r["table_name"]: r["layer"] for r in H.layer_inventory(
        {"shop_orders": present, "rpt_orders": None}, ["shop_orders", "rpt_orders"]).collect()}
    assert layers == {"shop_orders": "Raw", "rpt_orders": "Unknown"}
    empty = spark.createDataFrame([], RUN_LOG)
    stats = H.run_statistics(empty).first()
    assert stats["total_runs"] == 0 and stats["success_rate"] == Decimal("0.0") and stats["avg_duration"] is None
    assert H.latest_run(empty).first()["status"] == "unknown"
    jobs = {r["pipeline_name"]: r["status"] for r in H.latest_run_per_job(empty, ["a"]).collect()}
    assert jobs == {"a": "no_runs_found"}


def test_threshold_and_monitor_verdicts(spark):
    inv = spark.createDataFrame([("t1", 5), ("t2", 50)], "table_name string, row_count bigint")
    th = spark.createDataFrame(
        [("t1", "id", 1, 10, 1, True), ("t2", "id", 1, 10, 1, True), ("t2", "id", 1, None, 1, True),
         ("t1", "id", 9, 10, 1, False), ("missing", "id", 1, 10, 1, True)],
        "table_name string, grain_column string, min_rows bigint, max_rows bigint, "
        "max_freshness_hours int, is_active boolean")
    got = sorted((r["table_name"], r["max_rows"] or 0, r["within"]) for r in H.threshold_check(th, inv).collect())
    assert got == [("missing", 10, False), ("t1", 10, True), ("t2", 0, True), ("t2", 10, False)]
    jobs = spark.createDataFrame([("j", "success", None)], "pipeline_name string, status string, run_date timestamp_ntz")
    rpt = spark.createDataFrame([("o",)], "order_id string")
    fresh = spark.createDataFrame([(True,)], "fresh boolean")
    v = H.monitor_status(jobs, rpt, H.threshold_check(th, inv), fresh).first()
    assert v["verdict"] == "red" and v["reasons"] == ["threshold_breach"]
    ok = H.monitor_status(jobs, rpt, H.threshold_check(th.where("table_name = 't1'"), inv),
                          spark.createDataFrame([(False,)], "fresh boolean")).first()
    assert ok["verdict"] == "yellow" and ok["reasons"] == ["stale_data"]


def test_health_scores_round_down(spark):
    inv = spark.createDataFrame([("a", True), ("b", True), ("c", False)], "table_name string, healthy boolean")
    stats = spark.createDataFrame([(Decimal("87.5"),)], "success_rate decimal(9,1)")
    assert H.run_health_score(inv, stats).first()["health_score"] == 75   # 40 + 35
    checks = spark.createDataFrame([(True,), (True,), (True,), (True,), (False,)], "passed boolean")
    q = H.quality_health_score(inv, checks).first()
    assert (q["score"], q["status"]) == (73, "Warning")                   # 33.3 + 40


def test_demo_figures_match_the_sample_feed(spark):
    facts = spark.createDataFrame(
        [(1001, "completed", True, Decimal("150.00")), (1002, "completed", True, Decimal("89.99")),
         (1003, "cancelled", False, Decimal("89.99")), (1004, "completed", True, Decimal("450.51")),
         (1005, "pending", False, Decimal("75.00"))],
        "order_id bigint, status string, is_completed boolean, order_amount decimal(10,2)")
    k = D.demo_kpis(facts).first()
    assert (k["total_orders"], k["revenue"], k["completed_orders"], k["cancelled_orders"]) == (
        5, Decimal("690.50"), 3, 1)
    by = {r["status"]: (r["count"], r["revenue"]) for r in D.demo_status_revenue(facts).collect()}
    assert by["completed"] == (3, Decimal("690.50")) and by["pending"] == (1, Decimal("75.00"))


def test_shares_and_ranks(spark):
    df = spark.createDataFrame([("a", 2), ("b", 1)], "k string, orders bigint")
    got = {r["k"]: r["share"] for r in M.share_of_total(df, "orders", "share").collect()}
    assert got == {"a": 67, "b": 33}
    got = {r["k"]: r["pct"] for r in M.percent_of_leader(df, "orders", "pct").collect()}
    assert got == {"a": 100, "b": 50}


def test_category_labels(spark):
    df = spark.createDataFrame([("cama_mesa_banho",), (None,), ("informatica_acessorios_extra",)], "c string")
    got = [r[0] for r in df.select(category_label(F.col("c"))).collect()]
    assert got == ["Cama Mesa Banho", "Unknown", "Informatica Acessori"]


def test_daily_report_stats_equal_their_parts(spark, data_dir):
    rpt = QQ.report(spark, f"{data_dir}/odd")
    row = M.daily_report_stats(rpt, Q.validate(rpt, Q.report_suite())).first()
    parts = {"status_counts": M.status_counts(rpt), "tier_counts": M.delivered_tier_counts(rpt),
             "segment_counts": M.segment_counts(rpt), "payment_counts": M.payment_counts(rpt)}
    for name, df in parts.items():
        want = [(r[0], r[1]) for r in df.collect()]
        assert [(p["value"], p["count"]) for p in row[name]] == want, name
    totals = M.delivered_totals(rpt).first()
    assert row["delivered_revenue"] == totals["delivered_revenue"]
    assert row["avg_delivery_days"] == totals["avg_delivery_days"]
    assert row["total_orders"] == rpt.count() and row["checks_total"] == 13


def test_null_key_left_join_matches_a_plain_left_join(spark):
    from bazaar.functions.rows import left_join_on_nullable
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (5, "zz")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("b", 20), (None, 99)], "k string, v int")
    got = sorted(left_join_on_nullable(left, right, "k", "k", "id").select("id", "k", "v").collect())
    want = sorted(left.join(right, "k", "left").select("id", "k", "v").collect())
    assert got == want


def test_inventory_of_a_folder_with_a_missing_feed(spark, data_dir, scratch_dir):
    from bazaar.schemas import RAW_SCHEMAS
    for name in RAW_SCHEMAS:
        if name != "sellers":
            QQ.raw_tables(spark, f"{data_dir}/sf0.001")[name].write.parquet(f"{scratch_dir}/{name}.parquet")
    inv = {r["table_name"]: r for r in QQ.table_inventory(spark, scratch_dir).collect()}
    assert len(inv) == 19
    assert inv["sellers"]["row_count"] == 0 and not inv["sellers"]["healthy"]
    assert inv["shop_orders"]["healthy"] and inv["rpt_orders"]["healthy"]
    assert not inv["stg_sellers"]["healthy"] and not inv["dim_sellers"]["healthy"]
    layers = {r["table_name"]: r["layer"] for r in QQ.layer_inventory(spark, scratch_dir).collect()}
    assert layers["sellers"] == "Unknown" and layers["shop_orders"] == "Raw"


def test_every_check_kind_both_passes_and_fails(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, s string")
    bad = spark.createDataFrame([(1, None), (1, "z"), (500, "a")], "k int, s string")
    suite = [Q.expect_not_null("s"), Q.expect_unique("k"), Q.expect_in_set("s", ["a", "b"]),
             Q.expect_between("k", 0, 10), Q.expect_mean_between("k", 0, 10),
             Q.expect_row_count_between(1, 2)]
    assert all(r["success"] for r in Q.validate(good, suite).collect())
    assert not any(r["success"] for r in Q.validate(bad, suite).collect())
