"""A Merkle manifest of a table, and proofs that single rows belong to it.

Every row is a leaf of its group's tree, each tree's root is a leaf of the top tree, and the top tree's root names the
whole table.  A parent is the SHA-256 of its two children, or of the only one at the end of a level.

Trees grow in tiers: a task turns up to 4,096 neighbouring nodes into one.  Proofs go by the same runs of leaves.  A run
first lists the fewest nodes that it needs beyond its own to reach the root.  One join fetches these for all runs.  Each
run then derives the nodes that its proofs share, once, and writes every row's proof from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

RUN_LEVELS = 12
RANGE_ROWS = 50_000
TOP = ""


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each as its size in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(*parts: bytes) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, key, digest, ...) with their position ``at`` in the tree, by key, and the tree's size ``leaves``.

    Rows are dealt by ranges of (tree, key) and counted within them, so a tree of any size spreads over many tasks.
    """
    leaves = stored(leaves.withColumn("tie", F.monotonically_increasing_id()))
    order = ["key", "digest", "tie"]
    ranges = -(-leaves.count() // RANGE_ROWS) or 1
    dealt = stored(leaves.repartitionByRange(ranges, "tree", *order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("tree", "range").agg(F.count("*").alias("rows")).select(
        "tree", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("leaves"))
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return stored(dealt.withColumn("nth", nth).join(starts, ["tree", "range"])
                  .withColumn("at", F.col("start") + F.col("nth") - 1).drop("range", "start", "nth", "tie"))


def _width(leaves: int, level: int) -> int:
    return -(-leaves >> level)


def height(leaves: int) -> int:
    """Levels between a tree's leaves and its root."""
    return int(leaves - 1).bit_length()


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, leaves, level, at, digest) of the trees over numbered leaves, the leaves included."""
    schema = "tree string, leaves long, level int, at long, digest string"

    def climb(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("at")
        size, level, at = int(run["leaves"].iloc[0]), int(run["level"].iloc[0]), int(run["at"].iloc[0])
        nodes, found = [d.encode() for d in run["digest"]], []
        for level in range(level + 1, min(level + RUN_LEVELS, height(size)) + 1):
            nodes, at = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at >> 1
            found.append(pd.DataFrame({"level": level, "at": np.arange(at, at + len(nodes)),
                                       "digest": [n.decode() for n in nodes]}))
        out = pd.concat(found)
        return out.assign(tree=run["tree"].iloc[0], leaves=size)[["tree", "leaves", "level", "at", "digest"]]

    tier = leaves.select("tree", "leaves", F.lit(0).alias("level"), "at", "digest")
    nodes, largest, level = tier, leaves.agg(F.max("leaves")).first()[0] or 0, 0
    while _width(largest, level) > 1:
        run = F.shiftright("at", RUN_LEVELS)
        made = stored(tier.filter(F.col("leaves") > F.lit(1 << level)).groupBy("tree", run.alias("run")).applyInPandas(climb, schema))
        nodes, level = nodes.unionAll(made), level + RUN_LEVELS
        tier = made.filter(F.col("level") == level)
    return nodes


def roots(nodes: DataFrame) -> DataFrame:
    """The root (tree, digest) of every tree: the only node of its level that is the lowest such."""
    return nodes.filter((F.col("at") == 0) & (F.lit(1).cast("long") * F.expr("shiftleft(1L, level)") >= F.col("leaves"))
                        ).select("tree", "digest")


def missing_nodes(at: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, position) from which, with the leaves at the given positions, the root follows."""
    known, found = np.unique(at), []
    for level in range(height(leaves)):
        beside = known ^ 1
        absent = beside[(beside < _width(leaves, level)) & ~np.isin(beside, known)]
        found += [(level, int(i)) for i in absent]
        known = np.unique(known >> 1)
    return found


class Proofs:
    """Siblings on the way from some leaves of a tree to its root, derived once for all of them."""

    def __init__(self, own: dict[int, bytes], leaves: int, fetched: Mapping[tuple[int, int], bytes]):
        self.siblings: list[dict[int, bytes]] = []
        for level in range(height(leaves)):
            nodes = own | {i: d for (l, i), d in fetched.items() if l == level}
            self.siblings.append({i: nodes.get(i ^ 1, b"") for i in own})
            own = {i >> 1: _digest(nodes[i & ~1], nodes.get(i | 1, b"")) for i in own}
        self.root = own[0]

    def of(self, at: int) -> list[tuple[int, bytes]]:
        """(whether the sibling comes first, sibling or nothing) for each level above a leaf."""
        return [((at >> level) & 1, beside[at >> level]) for level, beside in enumerate(self.siblings)]


def folded(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for first, sibling in path:
        digest = _digest(sibling, digest) if first else _digest(digest, sibling)
    return digest


def proven_rows(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str,
                received: Mapping[str, str] | None = None) -> DataFrame:
    """Each row's leaf, its tree's root, the table's root, a digest of its proof, and whether a received copy passes.

    Leaves cover ``columns``.  There is one tree for each value of ``group_col``, with rows ordered by ``id_col``, and
    trees are ordered by that value, null first.  ``received`` names, for some columns, the column that holds the value
    as it arrived; without it the rows prove themselves.  Returns (id, leaf, subroot, root, proof_sha256, folded_root,
    verified).

    Null values, groups and ids are values of their own, and come first.  Repeated rows are leaves of their own.  Texts are
    hashed whole.  An empty table gives no rows.  Columns that are not named are ignored.
    """
    received = received or {}
    leaf = row_digest([F.col(f"`{c}`") for c in columns])
    arrived = row_digest([F.col(f"`{received.get(c, c)}`") for c in columns])
    same = F.lit(True)
    for name, other in received.items():
        same &= F.col(f"`{name}`").eqNullSafe(F.col(f"`{other}`"))
    # A null group is '-' and others start with '=', so that null comes first and differs from every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("-"))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("key"), leaf.alias("digest"),
                                  F.when(~same, arrived).alias("arrived")))
    nodes = grown(leaves)
    tops = numbered(roots(nodes).select(F.lit(TOP).alias("tree"), F.col("tree").alias("key"), "digest"))
    nodes = nodes.unionAll(grown(tops)).select("tree", "level", "at", F.col("digest").alias("node"))
    placed = stored(leaves.join(tops.select(F.col("key").alias("tree"), F.col("at").alias("top_at"), F.col("leaves").alias("tops")), "tree")
                    .withColumn("run", F.shiftright("at", RUN_LEVELS)))

    def wanted(run: pd.DataFrame) -> pd.DataFrame:
        tree, size, top_at, tops = run[["tree", "leaves", "top_at", "tops"]].iloc[0]
        below = [(tree, *n) for n in missing_nodes(run["at"].to_numpy(), size)] + [(tree, height(size), 0)]
        above = [(TOP, *n) for n in missing_nodes(np.array([top_at]), tops)] + [(TOP, height(tops), 0)]
        found = pd.DataFrame(below + above, columns=["tree", "level", "at"])
        return found.assign(of=tree, run=run["run"].iloc[0])

    def prove(run: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        tree, size, top_at, tops = run[["tree", "leaves", "top_at", "tops"]].iloc[0]
        known = {t: {} for t in (tree, TOP)}
        for t, level, at, node in zip(fetched["tree"], fetched["level"], fetched["at"], fetched["node"]):
            known[t][level, at] = node.encode()
        subroot, root = known[tree].pop((height(size), 0)), known[TOP].pop((height(tops), 0))
        own = Proofs({a: d.encode() for a, d in zip(run["at"], run["digest"])}, size, known[tree])
        top = Proofs({top_at: own.root}, tops, known[TOP])
        above = top.of(top_at)
        proofs, ends = [], []
        for at, arrived in zip(run["at"], run["arrived"]):
            path = own.of(at) + above
            proofs.append(_digest(*[sibling for _, sibling in path]).decode())
            ends.append((top.root if arrived is None else folded(arrived.encode(), path)).decode())
        return pd.DataFrame({"id": run["key"], "leaf": run["digest"], "subroot": subroot.decode(), "root": root.decode(),
                             "proof_sha256": proofs, "folded_root": ends, "verified": [e == root.decode() for e in ends]})

    asked = placed.select("tree", "run", "leaves", "at", "top_at", "tops").groupBy("tree", "run").applyInPandas(
        wanted, "tree string, level int, at long, of string, run long")
    fetched = stored(asked.join(nodes, ["tree", "level", "at"]))
    id_type = placed.schema["key"].dataType.simpleString()
    return placed.groupBy("tree", "run").cogroup(fetched.groupBy("of", "run")).applyInPandas(
        prove, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
