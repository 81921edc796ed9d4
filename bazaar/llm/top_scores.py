"""Exact search for the highest integer inner products, in three phases with one uniform threshold.

A score is the sum of partial scores from several lists; each list scores one slice of the components.  The vectors
lie in shards, and every shard keeps the lists of its own vectors.

1. Every shard sends the true scores of the vectors that lead its lists.  The k-th best of all is a safe cutoff: the
   result holds nothing below it.
2. The cutoff goes to every shard with the queries.  A vector can only reach it if at least one of its partial scores
   reaches the cutoff divided by the number of lists, so only these vectors stay.
3. Their remaining partial scores are added up, and those that reach the cutoff are sent and ranked.

Queries meet the shards in blocks, and each pair of a block and a shard sends at most k scores per query.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

TOP = 20
SCALE = 64
LISTS = 2
# Numbers that a shard of vectors and a block of queries hold, and pairs that one step of a task scores.
SHARD_NUMBERS = 1 << 21
BLOCK_NUMBERS = 1 << 19
STEP_PAIRS = 1 << 22

_NONE = np.iinfo(np.int64).max


def integer_vectors(table: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """Distinct rows (id, vector) with every component times ``scale``, rounded down.

    Rows without an id are left out, and so are vectors that are null or hold a null or non-finite component.
    """
    return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
            .select("id", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")).distinct())


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _packed(rows: DataFrame, part: str, numbers: int, ids: int) -> DataFrame:
    """Rows (size, part, data): the vectors of one size in parts of about ``numbers`` numbers, with ``ids`` ids each."""
    rows = stored(rows.withColumn("size", F.size("vector")))
    parts = -(-(rows.agg(F.sum("size")).first()[0] or 0) // numbers) or 1

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        known = np.full((len(frame), ids), _NONE)
        for i, some in enumerate(frame["ids"]):
            known[i, : len(some)] = some
        return pd.DataFrame({"size": [int(frame["size"].iloc[0])], part: [int(frame[part].iloc[0])],
                             "data": [_pack(vectors=np.stack(frame["vector"]), ids=known)]})

    return stored(rows.withColumn(part, F.pmod(F.xxhash64("vector", "ids"), F.lit(parts)).cast("int"))
                  .groupBy("size", part).applyInPandas(pack, f"size int, {part} int, data binary"))


def partial_scores(shard: np.ndarray, queries: np.ndarray, lists: int):
    """Steps (first query, partial scores by list) over a block of queries, in a type that holds them exactly."""
    length = [np.sqrt((v.astype(float) ** 2).sum(axis=1).max(initial=0)) for v in (shard, queries)]
    bound = lists * length[0] * length[1]
    exact = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else object
    slices = np.array_split(np.arange(shard.shape[1]), lists)
    x, q = [[v[:, s].astype(exact) for s in slices] for v in (shard, queries)]
    step = max(1, STEP_PAIRS // len(shard))
    for at in range(0, len(queries), step):
        yield at, [a[at : at + step] @ b.T for a, b in zip(q, x)]


def leading_scores(shard: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
                   lists: int) -> list[np.ndarray]:
    """True scores, k at most, of the vectors that lead the lists of a shard, for each query."""
    found = []
    most = min(k + 1, len(shard))
    for at, parts in partial_scores(shard, queries, lists):
        leaders = np.sort(np.hstack([np.argpartition(-p, most - 1, axis=1)[:, :most] for p in parts]), axis=1)
        score = sum(np.take_along_axis(p, leaders, 1) for p in parts)
        valid = np.ones(leaders.shape, bool)
        valid[:, 1:] = leaders[:, 1:] != leaders[:, :-1]  # a vector may lead several lists
        alone = ids[leaders, 1] == _NONE if ids.shape[1] > 1 else np.ones(leaders.shape, bool)
        valid &= ~(alone & (ids[leaders, 0] == own[at : at + len(leaders), None]))
        found += [np.sort(s[v])[::-1][:k].astype(np.int64) for s, v in zip(score, valid)]
    return found


def sufficient_scores(shard: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, cutoff: np.ndarray,
                      k: int, lists: int):
    """Arrays (query, id, score) of a shard's k best rows for each query among those that reach its cutoff."""
    for at, parts in partial_scores(shard, queries, lists):
        least = cutoff[at : at + len(parts[0]), None]
        reach = parts[0] * lists >= least
        for p in parts[1:]:
            reach |= p * lists >= least
        query, entry = np.nonzero(reach)
        score = sum(p[query, entry] for p in parts)
        enough = score >= least[query, 0]
        query, entry, score = query[enough] + at, entry[enough], score[enough].astype(np.int64)
        near = ids[entry]
        real = (near != _NONE) & (near != own[query, None])
        query, score, near = np.repeat(query, real.sum(axis=1)), np.repeat(score, real.sum(axis=1)), near[real]
        order = np.lexsort((near, -score, query))
        query, score, near = query[order], score[order], near[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield query[best], near[best], score[best]


def top_scores(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding", k: int = TOP,
               scale: int = SCALE, lists: int = LISTS) -> DataFrame:
    """The k rows of ``table`` with the highest integer inner product for each row of ``queries``.

    Returns (query_id, rank, id, score), ties to the smaller id, and all candidates where there are fewer than k.  A row
    is never its own candidate.  Rows without an id or with a null or non-finite component take no part; vectors of
    different sizes never meet.  Repeated rows count once; an id with several vectors is asked for each of them.
    Other columns are ignored.  A score beyond 64 bits raises an error.
    """
    # Of equal vectors only the k + 1 smallest ids can be among the results.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = (integer_vectors(table, id_col, vector, scale).withColumn("nth", nth).filter(F.col("nth") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = _packed(entries, "shard", SHARD_NUMBERS, k + 1)
    asked = _packed(integer_vectors(queries, id_col, vector, scale).select("vector", F.array("id").alias("ids")),
                    "block", BLOCK_NUMBERS, 1)
    keys = ["size", "shard", "block"]
    n_shards, n_blocks = (t.agg(F.max(c)).first()[0] or 0 for t, c in ((shards, "shard"), (asked, "block")))

    def met(blocks: DataFrame):
        """Every block of queries beside every shard, each pair a group of its own."""
        left = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks))))
        right = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards))))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys))

    def load(shard: pd.DataFrame, block: pd.DataFrame) -> tuple:
        x, q = (np.load(io.BytesIO(f["data"].iloc[0])) for f in (shard, block))
        return x["vectors"], x["ids"], q["vectors"], q["ids"][:, 0]

    def lead(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame(columns=["size", "block", "place", "scores"], dtype=object)
        found = leading_scores(*load(shard, block), k, lists)
        return pd.DataFrame({"size": block["size"].iloc[0], "block": block["block"].iloc[0],
                             "place": np.arange(len(found)), "scores": found})

    def resolve(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame(columns=["query_id", "place", "block", "size", "id", "score"], dtype=object)
        vectors, ids, wanted, own = load(shard, block)
        cutoff = np.full(len(wanted), -np.inf)
        for row in block["cutoffs"].iloc[0]:
            cutoff[row["place"]] = row["cutoff"]
        parts = list(sufficient_scores(vectors, ids, wanted, own, cutoff, k, lists))
        query, near, score = (np.concatenate([p[i] for p in parts]) for i in range(3))
        return pd.DataFrame({"query_id": own[query], "place": query, "block": block["block"].iloc[0],
                             "size": block["size"].iloc[0], "id": near, "score": score})

    leaders = met(asked).applyInPandas(lead, "size int, block int, place int, scores array<long>")
    kth = F.get(F.sort_array(F.flatten(F.collect_list("scores")), False), F.lit(k - 1))
    cutoffs = (leaders.groupBy("size", "block", "place").agg(kth.alias("cutoff")).filter("cutoff is not null")
               .groupBy("size", "block").agg(F.collect_list(F.struct("place", "cutoff")).alias("cutoffs")))
    informed = stored(asked.join(cutoffs, ["size", "block"], "left")
                      .withColumn("cutoffs", F.coalesce("cutoffs", F.array().cast("array<struct<place:int,cutoff:bigint>>"))))
    found = met(informed).applyInPandas(resolve, "query_id long, place int, block int, size int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "size", "block", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
