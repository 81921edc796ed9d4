"""Product rankings, category pairs, payment gaps and late translations on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from bazaar.operators import audits, merchandise
from bazaar.operators import models as MO
from bazaar.plans.upsert import merge_report
from tests.rows import line, money, order, product, raw_set


def _raw(spark, **more):
    return raw_set(
        spark,
        orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3")],
        customers=[("c1", "P", "01001", "x", "sp"), ("c2", "P", "01001", "x", "sp"), ("c3", "Q", "01001", "x", "sp")],
        lines=[line("o1", 1, "p1", 10, 1), line("o1", 2, "p1", 10, 1), line("o2", 1, "p2", 20, 1), line("o3", 1, "p3", "20.50", 0),
               line("o3", 2, "p4", 5, 0), line("o9", 1, "p1", 99, 0)],
        payments=[("o1", 1, "boleto", 1, money(22)), ("o2", 1, "boleto", 1, money(20)), ("o8", 1, "boleto", 1, money(3))],
        products=[product("p1", "brinquedos"), product("p2", "brinquedos"), product("p3", "brinquedos"), product("p4", "livros")], **more)


def test_products_are_ranked_within_category_and_month(spark):
    m = MO.build_report_models(_raw(spark))
    found = merchandise.product_sales_ranking(m.stg_order_items, m.stg_orders, m.stg_products)
    assert {r["product_id"]: (r["units"], r["revenue"], r["revenue_rank"], r["units_rank"]) for r in found.collect()} == {
        "p1": (2, Decimal("20.00"), 2, 1), "p2": (1, Decimal("20.00"), 3, 3), "p3": (1, Decimal("20.50"), 1, 2),
        "p4": (1, Decimal("5.00"), 1, 1)}


def test_pairs_of_categories_count_persons_once(spark):
    m = MO.build_report_models(_raw(spark))
    found = merchandise.category_affinity(m.stg_order_items, m.stg_orders, m.stg_customers, m.stg_products).collect()
    assert [tuple(r) for r in found] == [("brinquedos", "livros", 1, 2, 1, Decimal("1.0000"))]


def test_payment_gaps_name_their_reason(spark):
    m = MO.build_report_models(_raw(spark))
    found = audits.payment_reconciliation(m.fct_shop_orders, m.dim_payments)
    assert {r["order_id"]: (r["difference"], r["reason"]) for r in found.collect()} == {
        "o2": (Decimal("-1.00"), "underpaid"), "o3": (Decimal("-25.50"), "unpaid"), "o8": (Decimal("3.00"), "unknown_order")}


def test_a_late_translation_gives_the_report_of_a_full_build(spark):
    before, after = _raw(spark), _raw(spark, translation=[(" Brinquedos", "toys")])
    batch = {n: t.limit(0) for n, t in after.items()} | {"category_translation": after["category_translation"]}
    merged = merge_report(MO.build_report_models(before).rpt_orders, after, batch)
    full = MO.build_report_models(after).rpt_orders
    assert sorted(map(str, merged.collect())) == sorted(map(str, full.select(*merged.columns).collect()))
    assert {r["primary_category"] for r in merged.collect()} == {"toys"}
