"""Audits across tables: payments against orders, and links to rows that do not exist."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import trim_lower

MONEY = "decimal(18,2)"

# Child table, column, parent table with the column of the same name.
RAW_LINKS = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_lines", "product_id", "products"),
    ("order_lines", "seller_id", "sellers"),
    ("products", "product_category_name", "category_translation"),
    ("demo_orders", "customer_id", "demo_customers"),
)


def payment_reconciliation(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order id whose payments do not add up to its value, with the reason.

    ``facts`` has one row per order, ``payments`` one per paid order.
    """
    value = facts.select("order_id", "total_order_value", F.lit(True).alias("known"))
    paid = payments.select("order_id", "total_payment_value", F.lit(True).alias("paid"))
    zero = F.lit(0).cast(MONEY)
    both = value.join(paid, "order_id", "full").withColumns({
        "total_order_value": F.coalesce("total_order_value", zero),
        "total_payment_value": F.coalesce("total_payment_value", zero)})
    difference = (F.col("total_payment_value") - F.col("total_order_value")).cast(MONEY)
    reason = (F.when(F.col("known").isNull(), "unknown_order").when(F.col("paid").isNull(), "unpaid")
              .when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return (both.withColumn("difference", difference).where(F.col("difference") != 0)
            .select("order_id", "total_order_value", "total_payment_value", "difference", reason.alias("reason")))


def link_audit(tables: Mapping[str, DataFrame], links=RAW_LINKS) -> DataFrame:
    """Per link: child rows, those without a value, and those whose value no parent row has.

    Child rows are counted per value before they meet the parent, so a value that most rows
    share is one row in the join.  Categories are compared in lower case without outer spaces.
    """
    def one(child: str, column: str, parent: str) -> DataFrame:
        value = trim_lower(column) if column == "product_category_name" else F.col(column)
        counts = tables[child].groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(value.alias("value")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("value").isNotNull() & F.col("known").isNull()

        def rows(condition=F.lit(True)) -> F.Column:
            return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

        return counts.join(known, "value", "left").agg(
            F.lit(child).alias("child_table"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"),
            rows().alias("child_rows"), rows(F.col("value").isNull()).alias("null_rows"),
            rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"))

    return reduce(DataFrame.unionAll, [one(*link) for link in links])
