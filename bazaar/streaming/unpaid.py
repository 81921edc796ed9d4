"""Orders that stay unpaid, found while orders and payments arrive as streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAIT = "3 days"
LATENESS = "2 days"


def unpaid_orders(orders: DataFrame, payments: DataFrame, wait: str = WAIT, lateness: str = LATENESS) -> DataFrame:
    """Each order (order_id, ordered_at) without a payment (order_id, paid_at) by ``wait`` after its purchase.

    Both are streams whose events arrive up to ``lateness`` after their time, in any order, some of them twice.  A payment
    is never dated before its order.  Spark keeps an order until the watermark passes its due time, and a payment until no
    order of its time can arrive any more, so state follows the orders of a few days and not the history.
    """
    # An event exactly as old as the watermark counts as late, hence the extra second.
    delay = f"{lateness} 1 second"
    # Each event counts once: repeats have the same time, so they arrive while the first one is remembered or too late.
    bought = (orders.select("order_id", "ordered_at", _instant("ordered_at").alias("bought")).withWatermark("bought", delay)
              .dropDuplicatesWithinWatermark(["order_id"]))
    paid = (payments.select(F.col("order_id").alias("paid_order"), "paid_at", _instant("paid_at").alias("paid"))
            .withWatermark("paid", delay).dropDuplicatesWithinWatermark(["paid_order", "paid_at"]))
    due = F.col("ordered_at") + F.expr(f"interval {wait}")
    # The second line only tells Spark how long to keep events.  Its hour covers days that the session's zone makes longer.
    in_time = (F.col("order_id") == F.col("paid_order")) & (F.col("paid_at") <= due)
    kept = (F.col("paid") >= F.col("bought")) & (F.col("paid") <= F.col("bought") + F.expr(f"interval {wait} 1 hour"))
    return (bought.join(paid, in_time & kept, "leftOuter").where(F.col("paid_order").isNull())
            .select("order_id", "ordered_at", due.alias("due_at")))


def _instant(time: str) -> Column:
    """A time without zone as an instant, which watermarks need, whatever the session's zone."""
    return F.concat(F.col(time).cast("string"), F.lit("Z")).cast("timestamp")


def report_unpaid_orders(orders: DataFrame, payments: DataFrame, target: str, checkpoint: str, wait: str = WAIT,
                         lateness: str = LATENESS) -> None:
    """Append newly unpaid orders to ``target`` for all events that have landed, then stop.

    Progress and state live under ``checkpoint``: the next run goes on from there, and no order is reported twice.
    """
    query = (unpaid_orders(orders, payments, wait, lateness).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
