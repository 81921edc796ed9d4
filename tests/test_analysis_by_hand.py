"""The analysis tables against figures worked out by hand for six orders."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from bazaar.operators import metrics as M
from bazaar.operators import models as MO
from bazaar.plans.loads import ensure_table
from bazaar.sources.published import published_path
from tests.rows import line, order, product, raw_set


@pytest.fixture(scope="module")
def models(spark):
    """Person P buys in January, March and March; Q in January; R in March.  One order is late, one is canceled."""
    return MO.build_report_models(raw_set(
        spark,
        orders=[order("o1", "c1", bought="2023-01-01 10:00", delivered="2023-01-05 10:00"),
                order("o2", "c2", bought="2023-03-01 10:00", delivered="2023-03-11 10:00", estimated="2023-03-08 00:00"),
                order("o3", "c3", bought="2023-03-02 10:00", delivered="2023-03-04 10:00", estimated="2023-03-20 00:00"),
                order("o4", "c4", bought="2023-01-09 10:00", delivered="2023-01-12 10:00", estimated="2023-01-30 00:00"),
                order("o5", "c5", bought="2023-03-09 10:00", status="canceled", delivered=None)],
        customers=[("c1", "P", "01001", "x", "sp"), ("c2", "P", "01001", "x", "sp"), ("c3", "P", "01001", "x", "sp"),
                   ("c4", "Q", "20000", "y", "rj"), ("c5", "R", "20000", "y", "rj")],
        lines=[line("o1", 1, "p1", 10, 1), line("o2", 1, "p1", 20, 1), line("o2", 2, "p1", 5, 1, seller="s2"),
               line("o3", 1, "p1", 30, 1), line("o4", 1, "p1", 40, 1, seller="s2"), line("o5", 1, "p1", 50, 1, seller="s2")],
        products=[product("p1", "toys")], sellers=[("s1", "01001", "x", "sp"), ("s2", "20000", "y", "rj")]))


def test_cohorts_count_persons_once_a_month(models):
    found = {(r["cohort_month"], r["months_since"]): (r["cohort_size"], r["active_persons"], r["active_pct"])
             for r in M.cohort_retention(models.rpt_orders).collect()}
    assert sorted(found.values()) == [(1, 1, D("100.0")), (2, 1, D("50.0")), (2, 2, D("100.0"))]
    assert sorted(months for _, months in found) == [0, 0, 2]


def test_sellers_answer_for_their_delivered_orders_only(models):
    found = M.seller_delivery_performance(models.stg_order_items, models.rpt_orders)
    assert {r["seller_id"]: tuple(r)[1:] for r in found.collect()} == {
        "s1": (3, 1, D("33.3"), D("5.3"), D("60.00")), "s2": (2, 1, D("50.0"), D("6.5"), D("45.00"))}


def test_the_cube_adds_up_over_its_slices(models):
    cube = {tuple(r)[:4]: r["total_orders"] for r in M.kpi_cube(models.rpt_orders).collect()}
    assert cube["all", "all", "all", "all"] == cube["2023", "all", "all", "toys"] == 5
    assert cube["all", "all", "SP", "all"] == 3 and cube["all", "all", "RJ", "all"] == 2


def test_only_an_absent_table_counts_as_absent(spark, scratch_dir):
    assert published_path(spark, f"{scratch_dir}/new", "rpt_orders") is None
    ensure_table(spark, f"{scratch_dir}/orders", "shop_orders")
    assert spark.read.parquet(f"{scratch_dir}/orders").count() == 0
    with open(f"{scratch_dir}/damaged.parquet", "w") as file:
        file.write("not a table")  # damaged on purpose for the test
    with pytest.raises(Exception):
        ensure_table(spark, f"{scratch_dir}/damaged.parquet", "shop_orders")
