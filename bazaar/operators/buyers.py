"""Distinct buyers of any slice of the order report from a small stored summary.

Distinct counts do not add up: a person who bought in two states counts once in both together.  The summary therefore
keeps a sketch of the persons, which can be merged, for each year, segment, state and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.metrics import SLICE_KEYS, every_slice

# 2**14 registers give a standard error of 0.8 percent and take 16 KB at most.
SKETCH_BITS = 14


def buyer_summary(rpt: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Orders and a sketch of their persons per year, segment, state and category."""
    return rpt.groupBy(*SLICE_KEYS).agg(F.count("*").alias("orders"),
                                        F.hll_sketch_agg("customer_unique_id", F.lit(bits)).alias("persons"))


def buyers_by_slice(summary: DataFrame) -> DataFrame:
    """The number of orders and about how many persons placed them, for every slice of the report."""
    orders = F.coalesce(F.sum("orders"), F.lit(0))
    persons = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("persons")), F.lit(0))
    return every_slice(summary, [orders.alias("orders"), F.least(persons, orders).alias("buyers")], ["orders", "buyers"])
