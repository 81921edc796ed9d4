"""The small shop's order facts and dashboard figures.

The fact table joins staged orders to staged customers on ``customer_id``;
it keeps every order and lets a duplicated customer fan an order out, as the
shop's reports expect.  The figures below run over all fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.rows import left_join_on_nullable, ordered_result

MONEY = "decimal(18,2)"

FACT_COLUMNS = ("order_id", "order_date", "order_amount", "status", "is_completed",
                "customer_name", "customer_email", "customer_since")


def demo_order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join of staged orders to staged customers; customers may fan orders out."""
    cust = customers.select(
        F.col("customer_id").alias("c_id"), F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"), "customer_since")
    joined = left_join_on_nullable(orders, cust, "customer_id", "c_id", "order_id")
    return joined.select(*FACT_COLUMNS)


def demo_status_revenue(facts: DataFrame) -> DataFrame:
    """Fact rows and summed amount per cleaned status (null status its own group)."""
    return facts.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"), F.sum("order_amount").cast(MONEY).alias("revenue"))


def demo_daily_revenue(facts: DataFrame) -> DataFrame:
    """Fact rows and summed amount per order date, in date order."""
    per_day = facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast(MONEY).alias("revenue"))
    return ordered_result(per_day, "order_date")


def demo_kpis(facts: DataFrame) -> DataFrame:
    """Rows, revenue of flagged-completed orders, and completed and cancelled counts."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("is_completed"), F.col("order_amount"))), F.lit(0))
        .cast(MONEY).alias("revenue"),
        F.count_if(F.col("status") == F.lit("completed")).alias("completed_orders"),
        F.count_if(F.col("status") == F.lit("cancelled")).alias("cancelled_orders"),
    )


def demo_order_listing(facts: DataFrame) -> DataFrame:
    """Every fact row with the listing's columns; neither sorted nor limited."""
    return facts.select("order_id", "order_date", "customer_name", "status", "order_amount",
                        "is_completed")
