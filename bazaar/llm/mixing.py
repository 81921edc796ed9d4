"""Mix sources to target weights by words, exactly.

Each source gets a target number of words.  Whole passes over the source come first; the rest is a subset-sum
problem.  Documents of one length are interchangeable, so it is solved on the number of documents per length: an even
share of every length, then a bounded knapsack for the words still missing.  Seeded hashes pick the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# The knapsack covers the last words of a budget; everything before is filled length by length.
KNAPSACK_WORDS = 4096
# Documents of one length are ranked within so many hash ranges, so that no task ranks them all.
RANGES = 4096


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """Targets from rows (source, source_size), one per source: adds weight and target.

    Sources take the weights in turn, ordered by code point with null last.  All sizes together are shared by weight.
    No source gets more than ``most`` times its size; what it leaves is shared among the others by weight, again
    and again.  That ends at one common level of words per unit of weight, found here in one pass over the sources
    ordered by the level at which each is full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * float(most)
    ranked = (sizes.withColumn("weight", F.get(values, turn % len(weights)))
              .withColumn("full_at", full / F.col("weight")))
    upto = Window.orderBy("full_at", F.col("source").isNull(), F.col("source").cast("binary"))
    before, all_rows = upto.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    rest = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(upto.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", rest / open_weight)
    # The first source that the level does not fill sets the level of all after it.
    settled = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(all_rows)
    return level.select("source", "source_size", "weight",
                        F.least(full, F.col("weight") * settled["level"]).alias("target"))


def choose_counts(length: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to the budget, or as near below as they can.

    An even share of each length keeps the mix of lengths.  What is missing is filled from the longest length down to
    ``KNAPSACK_WORDS``, and a bounded knapsack finds the best sum for the remainder.
    """
    total = int((length * available).sum())
    if budget >= total:
        return available.copy()
    take = np.floor(available * (budget / total)).astype(np.int64)
    left = budget - int((length * take).sum())
    for i in np.argsort(-length, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(available[i] - take[i]), (left - KNAPSACK_WORDS // 2) // int(length[i]))
        take[i] += max(more, 0)
        left -= max(more, 0) * int(length[i])
    # Some documents go back, so that the knapsack has short and long ones to work with.
    for i in np.argsort(length, kind="stable"):
        if left >= KNAPSACK_WORDS:
            break
        back = min(int(take[i]), -(-512 // int(length[i])))
        take[i] -= back
        left += back * int(length[i])
    # For each sum, the length that reached it first; unreachable sums stay at -1.
    reach = np.full(left + 1, -1, np.int32)
    reach[0] = len(length)
    for i in np.flatnonzero((length <= left) & (available > take)):
        if reach[left] >= 0:
            break
        size, free = int(length[i]), int(available[i] - take[i])
        known = reach >= 0
        for _ in range(min(free, left // size)):
            new = np.flatnonzero(known[:-size] & ~known[size:]) + size
            if not len(new):
                break
            reach[new] = i
            known[new] = True
    at = int(np.flatnonzero(reach >= 0).max())
    while at > 0:
        take[reach[at]] += 1
        at -= int(length[reach[at]])
    return take


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    passes, budget = divmod(int(round(target)), max(size, 1))
    extra = choose_counts(rows["size"].to_numpy(), rows["n"].to_numpy(), budget)
    return pd.DataFrame({"source": rows["source"], "size": rows["size"], "passes": passes, "extra": extra})


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, seed: int = 7, keep: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document: the kept columns as the struct ``row``, size, source_size, target, repeats.

    A source's taken words equal its target, rounded, whenever its lengths allow.  Reruns give the same result.
    Documents without words are never taken.  A null source is a source of its own.  Among repeated rows with one
    id, it does not matter which are taken, as they are equal.
    """
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row"),
                        F.col(source).cast("string").alias("source"), word_count(text).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    # Counting the words twice costs less than keeping a copy of all texts.
    sized = named.withColumn("range", F.pmod("draw", F.lit(RANGES)).cast("int"))
    ranges = stored(sized.groupBy("source", "size", "range").agg(F.count("*").alias("n")))
    lengths = ranges.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(sizes, weights))
    planned = (lengths.filter("size > 0").join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
               .groupBy("source").applyInPandas(_plan, "source string, size long, passes long, extra long"))
    # Whole hash ranges are taken up to the one in which the number of extra documents falls.
    ahead = F.sum("n").over(Window.partitionBy("source", "size").orderBy("range")) - F.col("n")
    planned = planned.toDF("s", "l", "passes", "extra")
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))
    cuts = (ranges.withColumn("ahead", ahead).join(planned, same)
            .select(F.col("source").alias("s"), F.col("size").alias("l"), F.col("range").alias("g"), "passes",
                    F.greatest(F.lit(0), F.least("n", F.col("extra") - F.col("ahead"))).alias("from_range"), "n"))
    placed = sized.join(cuts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l"))
                        & (F.col("range") == F.col("g")), "left")
    nth = F.row_number().over(Window.partitionBy("source", "size", "range").orderBy("draw"))
    taken = placed.withColumn("repeats", F.coalesce(F.col("passes") + (nth <= F.col("from_range")).cast("long"), F.lit(0)))
    totals = targets.select(F.col("source").alias("t"), "source_size", "target")
    return (taken.join(totals, F.col("source").eqNullSafe(F.col("t")), "left")
            .select("row", "size", "source_size", "target", "repeats"))


def mixed_corpus(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                 weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The documents of the mix with their columns as they were, each as often as the mix takes it."""
    found = mix_sources(docs, id_col, text, source, weights, seed).filter("repeats > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
