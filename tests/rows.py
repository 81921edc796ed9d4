"""Small hand-built raw tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bazaar.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def raw_set(spark, orders=(), customers=(), lines=(), payments=(), products=(), sellers=(),
            translation=()):
    """The seven order-domain raw tables from row lists (missing ones empty)."""
    return {
        "shop_orders": table(spark, "shop_orders", list(orders)),
        "shop_customers": table(spark, "shop_customers", list(customers)),
        "order_lines": table(spark, "order_lines", list(lines)),
        "order_payments": table(spark, "order_payments", list(payments)),
        "products": table(spark, "products", list(products)),
        "sellers": table(spark, "sellers", list(sellers)),
        "category_translation": table(spark, "category_translation", list(translation)),
    }


def order(oid, cid, status="delivered", bought="2023-01-01 10:00", delivered="2023-01-05 10:00",
          estimated="2023-01-10 00:00"):
    return (oid, cid, status, ts(bought), ts(bought), ts(bought),
            ts(delivered) if delivered else None, ts(estimated) if estimated else None)


def line(oid, item, product, price, freight, seller="s1"):
    return (oid, item, product, seller, ts("2023-01-02 00:00"),
            None if price is None else money(price), None if freight is None else money(freight))


def product(pid, category):
    return (pid, category, 10, 100, 1, 500, 10, 10, 10)
