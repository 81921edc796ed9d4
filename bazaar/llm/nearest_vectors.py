"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard.

One more component, the root of what a vector lacks to the largest length, turns the largest inner product into the
smallest distance.  Each shard of vectors gets a tree: a node keeps the distances from a vantage point to both halves
of its vectors, and the triangle inequality rules out a half that must lie beyond the neighbours found so far.
Ruling out is relaxed by a factor: 1 gives exact results, more skips halves that are only just in reach.

Queries go through the trees in blocks.  Equal vectors are one entry, so a frequent vector costs no more than a rare one.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

NEIGHBOURS = 20
FACTOR = 1.1
SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
LEAF = 128
# Entries kept beyond the neighbours asked for, as matrix products round ties either way.
SPARE = 8


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def build_tree(vectors: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors, nodes as (vantage, start, middle, end, left, right), and distance ranges of both halves.

    A leaf has no middle.  Positions refer to the order.
    """
    lack = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    points = np.column_stack([vectors, lack])
    order, nodes, spans = np.arange(len(points)), [], []

    def grow(start: int, end: int) -> int:
        at = len(nodes)
        nodes.append([order[start], start, -1, end, -1, -1])
        spans.append([0.0] * 4)
        if end - start > LEAF:
            members = order[start:end]
            # The member farthest from the first one lies at the edge, where distances spread most.
            far = members[((points[members] - points[members[0]]) ** 2).sum(axis=1).argmax()]
            away = np.sqrt(((points[members] - points[far]) ** 2).sum(axis=1))
            half = np.argpartition(away, len(members) // 2)
            order[start:end], away = members[half], away[half]
            middle = start + len(members) // 2
            low, high = away[: middle - start], away[middle - start :]
            spans[at] = [low.min(), low.max(), high.min(), high.max()]
            nodes[at] = [far, start, middle, end, grow(start, middle), grow(middle, end)]
        return at

    grow(0, len(points))
    return order, np.array(nodes), np.array(spans)


def search_tree(vectors: np.ndarray, tree: tuple, longest: float, queries: np.ndarray, k: int,
                factor: float) -> tuple[np.ndarray, np.ndarray]:
    """The k best vectors of each query and their inner products, -1 where there are fewer."""
    order, nodes, spans = tree
    best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    size = (queries**2).sum(axis=1)
    lack = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))

    def visit(node: int, asked: np.ndarray) -> None:
        if not len(asked):
            return
        vantage, start, middle, end, left, right = nodes[node]
        if middle < 0:
            members = order[start:end]
            score = np.hstack([best[asked], queries[asked] @ vectors[members].T])
            index = np.hstack([found[asked], np.broadcast_to(members, (len(asked), len(members)))])
            top = np.argpartition(-score, k - 1, axis=1)[:, :k]
            best[asked], found[asked] = np.take_along_axis(score, top, 1), np.take_along_axis(index, top, 1)
            return
        away = np.sqrt(((queries[asked] - vectors[vantage]) ** 2).sum(axis=1) + lack[vantage] ** 2)
        near_left = away <= (spans[node, 1] + spans[node, 2]) / 2

        def in_reach(of: np.ndarray, low: float, high: float) -> np.ndarray:
            apart = np.maximum(np.maximum(low - away[of], away[of] - high), 0)
            # The distance of the worst neighbour so far follows from its inner product.
            worst = np.sqrt(np.maximum(size[asked[of]] + longest**2 - 2 * best[asked[of]].min(axis=1), 0))
            return of[apart * factor <= worst * (1 + 1e-12)]

        a, b = np.flatnonzero(near_left), np.flatnonzero(~near_left)
        visit(left, asked[in_reach(a, *spans[node, :2])])
        visit(right, asked[in_reach(b, *spans[node, 2:])])
        visit(right, asked[in_reach(a, *spans[node, 2:])])
        visit(left, asked[in_reach(b, *spans[node, :2])])

    visit(0, np.arange(len(queries)))
    return found, best


def settle_ties(vectors: np.ndarray, queries: np.ndarray, found: np.ndarray, best: np.ndarray, k: int) -> None:
    """Where more vectors may tie for place k than were kept, find the first ones among all vectors anew, in place.

    Equal products go to the vector that comes first.
    """
    most = found.shape[1]
    if most == len(vectors) or most < k:
        return
    blur = 1e-12 * np.sqrt((queries**2).sum(axis=1) * (vectors**2).sum(axis=1).max())
    kth = -np.partition(-best, k - 1, axis=1)[:, k - 1]
    for q in np.flatnonzero(kth - best.min(axis=1) <= blur):
        rough = vectors @ queries[q]
        near = np.flatnonzero(rough >= np.partition(rough, -most)[-most] - blur[q])
        score = (queries[q] * vectors[near]).sum(axis=1)
        first = np.lexsort((near, -score))[:most]
        found[q], best[q] = near[first], score[first]


def usable_vectors(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Rows (id, vector) with an id and a vector of finite numbers, not all of them zero."""
    return (table.select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
            .filter(F.exists("vector", lambda x: x != 0)))


def nearest_vectors(table: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                    k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The k rows of ``table`` with the largest inner product for each row of ``queries``.

    Returns (query_id, rank, id, score), ties to the smaller id.  A row is never its own neighbour.  Vectors that are
    null, all zero or not finite take no part, nor do rows without an id; vectors of different sizes never meet.
    Repeated rows count once.
    """
    rows = usable_vectors(table, id_col, vector).distinct()
    # Of equal vectors only the k + 1 smallest ids can be among the neighbours.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = stored(rows.withColumn("nth", nth).filter(F.col("nth") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .withColumn("size", F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = entries.agg(F.count("*"), F.max(length)).first()
    asked = stored(usable_vectors(queries, id_col, vector).distinct().withColumn("size", F.size("vector")))
    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    longest = float(longest or 0.0) * (1 + 1e-9)

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("ids", key=lambda ids: ids.str[0])
        vectors = np.stack(frame["vector"])
        order, nodes, spans = build_tree(vectors, longest)
        ids = np.full((len(frame), k + 1), np.iinfo(np.int64).max)
        for i, known in enumerate(frame["ids"]):
            ids[i, : len(known)] = known
        return pd.DataFrame({"size": [vectors.shape[1]], "shard": [int(frame["shard"].iloc[0])],
                             "tree": [_pack(vectors=vectors, ids=ids, order=order, nodes=nodes, spans=spans)]})

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(frame["vector"])
        return pd.DataFrame({"size": [vectors.shape[1]], "block": [int(frame["block"].iloc[0])],
                             "asked": [_pack(vectors=vectors, ids=frame["id"].to_numpy())]})

    def search(frames):
        for frame in frames:
            for tree, asked in zip(frame["tree"], frame["asked"]):
                tree, asked = np.load(io.BytesIO(tree)), np.load(io.BytesIO(asked))
                vectors, ids, wanted = tree["vectors"], tree["ids"], asked["vectors"]
                most = min(k + 1 + SPARE, len(vectors))
                found, best = search_tree(vectors, (tree["order"], tree["nodes"], tree["spans"]), longest, wanted, most, factor)
                settle_ties(vectors, wanted, found, best, k + 1)  # vectors are in the order of their smallest ids
                query = np.repeat(np.arange(len(wanted)), most)
                entry = found.ravel()
                query, entry = query[entry >= 0], entry[entry >= 0]
                score = (wanted[query] * vectors[entry]).sum(axis=1)
                query, score, near = np.repeat(query, k + 1), np.repeat(score, k + 1), ids[entry].ravel()
                real = (near < np.iinfo(np.int64).max) & (near != asked["ids"][query])
                query, score, near = query[real], score[real], near[real]
                order = np.lexsort((near, -score, query))
                query, score, near = query[order], score[order], near[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pd.DataFrame({"query_id": asked["ids"][query[first]], "place": query[first],
                                    "id": near[first], "score": score[first]})

    trees = stored(entries.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
                   .groupBy("size", "shard").applyInPandas(build, "size int, shard int, tree binary"))
    packed = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                    .groupBy("size", "block").applyInPandas(gather, "size int, block int, asked binary"))
    met = (trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .join(packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), ["size", "shard", "block"])
           .repartition(shards * blocks, "shard", "block"))
    found = met.select("tree", "asked").mapInPandas(search, "query_id long, place int, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
