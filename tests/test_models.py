"""Staging and model rules on small hand-built rows, dirty ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.functions import ratio_half_up
from bazaar.operators import models as MO
from bazaar.operators import staging as ST
from tests.rows import line, money, order, product, raw_set, table, ts


def rows_by_id(df, key="order_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_stage_orders_keeps_last_row_and_normalises_status(spark):
    raw = table(spark, "shop_orders", [
        order("o1", "c1", " Delivered "),
        order("o1", "c1", " Delivered "),            # exact repeat
        order("o1", "c2", "shipped"),                # sorts last by customer_id
        order("o2", "c3", None),
        order(None, "c4", "delivered"),              # no id: dropped
        order("o3", "c5", "CANCELED"),
    ])
    got = rows_by_id(ST.stage_orders(raw))
    assert set(got) == {"o1", "o2", "o3"}
    assert got["o1"]["customer_id"] == "c2" and got["o1"]["order_status"] == "shipped"
    assert got["o2"]["order_status"] is None
    assert got["o2"]["is_delivered"] is False and got["o2"]["is_canceled"] is False
    assert got["o3"]["order_status"] == "canceled" and got["o3"]["is_canceled"] is True


def test_latest_row_does_not_depend_on_input_order(spark):
    rows = [order("o1", "c1", "delivered"), order("o1", None, "shipped"), order("o1", "c0", "x")]
    a = ST.stage_orders(table(spark, "shop_orders", rows)).collect()
    b = ST.stage_orders(table(spark, "shop_orders", rows[::-1])).collect()
    assert a == b and a[0]["customer_id"] == "c1"


def test_stage_products_translation_rules(spark):
    raw = raw_set(spark,
                  products=[product("p1", " Cama_Mesa "), product("p2", "sem_traducao"), product("p3", None)],
                  translation=[("cama_mesa", "bed_table  "), ("CAMA_MESA", "bed_table  "),
                               ("cama_mesa", "alpha")])
    got = rows_by_id(ST.stage_products(raw["products"], raw["category_translation"]), "product_id")
    assert got["p1"]["product_category_name"] == "cama_mesa"
    assert got["p1"]["category_english"] == "alpha"          # least English name wins
    assert got["p2"]["category_english"] == "sem_traducao"   # untranslated keeps its own name
    assert got["p3"]["category_english"] is None


def test_rollup_totals_and_dearest_item(spark):
    raw = raw_set(
        spark,
        orders=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1"), order("o4", "c1")],
        lines=[
            line("o1", 1, "p1", 10, 1), line("o1", 2, "p2", 30, 2), line("o1", 3, "p1", 30, 3),
            line("o2", 1, "pX", 50, 0), line("o2", 2, "p1", 20, 1),      # dearest product unknown
            line("o3", 1, "p2", None, 5), line("o3", 2, "p1", 1, 1),     # unpriced item loses
        ],
        payments=[("o1", 1, "credit_card", 1, money(40)), ("o1", 2, "voucher", 1, money(26))],
        products=[product("p1", "toys"), product("p2", None)],
    )
    m = MO.build_report_models(raw)
    roll = rows_by_id(m.item_rollup)
    assert roll["o1"]["total_items"] == 3 and roll["o1"]["total_price"] == Decimal("70.00")
    assert roll["o1"]["total_freight"] == Decimal("6.00")
    assert roll["o1"]["primary_category"] is None              # item 2 (30.00, no category) wins the tie
    assert roll["o2"]["primary_category"] is None              # unknown product: next item not used
    assert roll["o3"]["primary_category"] == "toys"
    rpt = rows_by_id(m.rpt_orders)
    assert rpt["o1"]["total_order_value"] == Decimal("76.00")   # not multiplied by two payments
    assert rpt["o1"]["total_payment_value"] == Decimal("66.00")
    assert rpt["o1"]["primary_payment_type"] == "credit_card"
    assert rpt["o4"]["total_items"] == 0 and rpt["o4"]["total_order_value"] == Decimal("0.00")
    assert rpt["o4"]["freight_pct_of_order"] is None and rpt["o4"]["primary_payment_type"] is None
    assert rpt["o4"]["total_payment_value"] == Decimal("0.00")


def test_delivery_days_and_tiers(spark):
    orders = [
        order("a", "c", bought="2023-01-01 23:59", delivered="2023-01-02 00:01", estimated="2023-01-02 00:00"),
        order("b", "c", delivered="2023-01-08 09:00"),   # 7 days
        order("c", "c", delivered="2023-01-09 09:00"),   # 8 days
        order("d", "c", delivered="2023-01-15 09:00"),   # 14 days
        order("e", "c", delivered="2023-01-16 09:00"),   # 15 days
        order("f", "c", delivered="2022-12-30 09:00"),   # before purchase
        order("g", "c", "delivered", delivered=None),
    ]
    got = rows_by_id(MO.delivery_metrics(ST.stage_orders(table(spark, "shop_orders", orders))))
    assert got["a"]["days_to_deliver"] == 1 and got["a"]["delivery_status"] == "On Time"
    assert [got[k]["delivery_speed_tier"] for k in "bcdefg"] == [
        "Fast", "Normal", "Normal", "Slow", "Fast", "Not Delivered"]
    assert got["f"]["days_to_deliver"] == -2
    assert got["e"]["delivery_status"] == "Late" and got["g"]["delivery_status"] == "Not Delivered"


def test_segments_count_orders_per_person(spark):
    raw = raw_set(
        spark,
        orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c4"),
                order("o5", "c5"), order("o6", "c9")],
        customers=[("c1", "P", "01001", "x", "sp"), ("c2", "P", "01001", "x", "sp"),
                   ("c3", "P", "01001", "x", "sp"), ("c4", "Q", "01001", "x", "sp"),
                   ("c5", None, "01001", "x", "sp")],
    )
    rpt = rows_by_id(MO.build_report_models(raw).rpt_orders)
    assert rpt["o1"]["customer_segment"] == "Loyal" and rpt["o4"]["customer_segment"] == "One Time"
    assert rpt["o5"]["customer_segment"] is None and rpt["o6"]["customer_unique_id"] is None
    assert rpt["o1"]["customer_state"] == "SP"


def test_report_has_one_row_per_staged_order_and_keeps_value_total(spark, data_dir):
    from bazaar.plans import queries as Q
    folder = f"{data_dir}/sf0.001"
    m = Q.report_models(spark, folder)
    assert m.rpt_orders.count() == m.stg_orders.count() == m.rpt_orders.select("order_id").distinct().count()
    items = m.stg_order_items.join(m.stg_orders.select("order_id"), "order_id", "left_semi")
    want = items.agg(F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))).first()[0]
    assert m.rpt_orders.agg(F.sum("total_order_value")).first()[0] == want


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3),
                                (Decimal("5.00"), 0), (None, 1)], "n decimal(18,2), d bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, "decimal(18,2)")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), None, None]


def test_stage_demo_rules(spark):
    orders = table(spark, "demo_orders", [
        (1, "C1", ts("2024-01-15 08:23"), " Completed ", money(10)),
        (2, "C1", ts("2024-01-15 09:00"), "completed", money(20)),
        (2, "C1", ts("2024-01-15 09:00"), "completed", money(20)),   # repeated row stays
        (3, "C2", ts("2024-01-16 09:00"), None, None),
        (None, "C1", ts("2024-01-16 09:00"), "completed", money(5)),  # no id: dropped
    ])
    got = ST.stage_demo_orders(orders).orderBy("order_id").collect()
    assert [r["order_id"] for r in got] == [1, 2, 2, 3]
    assert got[0]["status"] == "completed" and got[0]["is_completed"] is False
    assert got[1]["is_completed"] is True and got[3]["is_completed"] is False
    assert got[0]["order_date"] == dt.date(2024, 1, 15)
    # Made-up names and e-mail addresses for the test.
    customers = table(spark, "demo_customers", [
        ("C1", "Ana", None, " Ana@Example.COM", ts("2020-05-01 10:00")),
        ("C1", "Ana", "Lima", "ana@x.org", ts("2020-05-01 10:00")),
    ])
    cust = ST.stage_demo_customers(customers).orderBy(F.col("last_name").asc_nulls_first()).collect()
    assert cust[0]["full_name"] is None and cust[0]["email"] == "ana@example.com"
    assert cust[1]["full_name"] == "Ana Lima"
