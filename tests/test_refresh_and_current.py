"""Refreshing the report batch by batch, and answering from a build while its input files stay the same."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaar.operators import models as MO
from bazaar.operators.versions import version_changes
from bazaar.plans import current, jobs
from bazaar.plans import queries as Q
from bazaar.plans.refresh import refresh_report
from bazaar.schemas import ORDER_DOMAIN_TABLES, REPORT_INPUTS
from tests.rows import line, money, order, product, raw_set


def batches(spark) -> list[dict]:
    """A first load, an order by a known person, and late items, payments and translations."""
    first = raw_set(spark, orders=[order("o1", "c1"), order("o2", "c2")],
                    customers=[(c, p, "01001", "x", "sp") for c, p in (("c1", "P"), ("c2", "Q"), ("c3", "P"))],
                    lines=[line("o1", 1, "p1", 10, 1)], payments=[("o1", 1, "boleto", 1, money(11))], products=[product("p1", "jogos")])
    second = raw_set(spark, orders=[order("o3", "c3", bought="2024-01-01 10:00")], lines=[line("o3", 1, "p1", 5, 1)])
    late = raw_set(spark, lines=[line("o2", 1, "p1", 7, 0)], payments=[("o2", 1, "voucher", 1, money(7))], translation=[("jogos", "games")])
    return [{n: b[n] for n in REPORT_INPUTS} for b in (first, second)] + [{n: late[n] for n in ("order_lines", "order_payments", "category_translation")}]


def rows(df) -> list[str]:
    return sorted(map(str, df.select(*MO.REPORT_COLUMNS).collect()))


def test_each_refresh_gives_the_report_of_a_full_build(spark, scratch_dir):
    received, summaries = raw_set(spark), []
    for batch in batches(spark):
        summaries.append(tuple(refresh_report(spark, scratch_dir, batch).first())[:3])
        received |= {n: received[n].unionByName(df) for n, df in batch.items()}
        assert rows(jobs.published_report(spark, scratch_dir)) == rows(MO.build_report_models(received).rpt_orders)
    # The second order of P changes the segment of the first; the translation then renames the category of all.
    assert summaries == [(2, 2, 0), (3, 1, 1), (3, 0, 3)]
    again = refresh_report(spark, scratch_dir, batches(spark)[1]).first()
    assert (again["orders_total"], again["orders_added"], again["orders_changed"]) == (3, 0, 0)


def test_a_refresh_that_fails_publishes_nothing_and_is_logged(spark, scratch_dir):
    first, second, _ = batches(spark)
    refresh_report(spark, scratch_dir, first)
    broken = second | {"order_lines": second["order_lines"].withColumn("price", F.raise_error(F.lit("made up for the test")).cast("decimal(10,2)"))}
    with pytest.raises(Exception, match="made up for the test"):
        refresh_report(spark, scratch_dir, broken)
    assert jobs.published_report(spark, scratch_dir).count() == 2
    assert refresh_report(spark, scratch_dir, second).first()["orders_added"] == 1
    log = spark.read.parquet(f"{scratch_dir}/run_log").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in log} == {"success": 2, "failed": 1}


def test_versions_of_a_table_are_compared_by_key(spark):
    before = spark.createDataFrame([(1, None, "a"), (2, 5, "b"), (3, 6, "c")], "k int, n int, t string")
    after = spark.createDataFrame([("a", 1, None), ("b", 2, 7), ("d", 4, None)], "t string, k int, n int")
    assert {tuple(r) for r in version_changes(before, after, "k").collect()} == {(2, "changed"), (3, "removed"), (4, "added")}


def land(folder: str, tables: dict, part: str) -> None:
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet/{part}")


def test_a_build_is_current_until_a_file_lands(spark, scratch_dir):
    first, second, _ = batches(spark)
    source, target = f"{scratch_dir}/landed", f"{scratch_dir}/tables"
    land(source, first, "")
    answers = [current.current_report(spark, source, target, REPORT_INPUTS) for _ in range(2)]
    assert [(rebuilt, df.count()) for df, rebuilt in answers] == [(True, 2), (False, 2)]
    second["shop_orders"].coalesce(1).write.mode("append").parquet(f"{source}/shop_orders.parquet")
    report, rebuilt = current.current_report(spark.newSession(), source, target, REPORT_INPUTS)
    assert rebuilt and report.count() == 3


def test_a_build_that_stops_midway_is_not_current(spark, scratch_dir, monkeypatch):
    source, target = f"{scratch_dir}/landed", f"{scratch_dir}/tables"
    land(source, batches(spark)[0], "")

    def stopped(*args, **kwargs):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(current, "commit_versions", stopped)
        with pytest.raises(RuntimeError):
            current.current_report(spark, source, target, REPORT_INPUTS)
    assert current.current_report(spark, source, target, REPORT_INPUTS)[1]


def test_a_published_report_without_orders_can_be_read(spark, scratch_dir):
    raw = raw_set(spark)
    jobs.build_order_report(raw, scratch_dir)
    assert jobs.published_report(spark, scratch_dir).count() == 0
    assert Q.M.business_kpis(jobs.published_report(spark, scratch_dir)).first()["total_orders"] == 0


@pytest.mark.parametrize("damage", ["noise", "renamed column"])
def test_inventories_keep_the_row_of_a_table_that_cannot_be_read(spark, scratch_dir, damage):
    raw = raw_set(spark, orders=[order("o1", "c1")], sellers=[("s1", "01001", "x", "sp")])
    land(scratch_dir, {n: df for n, df in raw.items() if n != "sellers"}, "")
    if damage == "noise":
        with open(f"{scratch_dir}/sellers.parquet", "w") as f:
            f.write("not a table")  # made up for the test
    else:
        raw["sellers"].withColumnRenamed("seller_city", "town").write.parquet(f"{scratch_dir}/sellers.parquet")
    for inventory in (Q.table_inventory, Q.layer_inventory):
        found = {r["table_name"]: (r["row_count"], r["healthy"]) for r in inventory(spark, scratch_dir).collect()}
        assert len(found) == 19 and found["sellers"] == found["dim_sellers"] == (0, False)
        assert found["shop_orders"] == found["rpt_orders"] == (1, True)
    assert {r["table_name"] for r in Q.grain_counts(spark, scratch_dir).collect()} >= {"sellers", "dim_sellers"}


def test_the_order_feeds_are_those_that_a_report_reads():
    assert set(REPORT_INPUTS) == set(ORDER_DOMAIN_TABLES) - {"sellers"}
