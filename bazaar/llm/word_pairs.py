"""A language model over word pairs, for corpora whose pairs fit into no single task.

A pair of neighbouring words becomes a hash.  The hashes of all texts are dealt out by range, and each range is counted
and looked up by one task, so neither the driver nor any task holds the whole model, however large the corpus grows.

The model is modified Kneser-Ney in its back-off form: a pair that was counted n times has the chance (n - discount) /
(times its first word has a successor).  Every pair of a text was counted, so no text ever backs off to single words.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B

# First words are counted by hash slot, which bounds the table that every task holds.
SLOTS = 1 << 18
# Pairs that one range holds on average.
RANGE_PAIRS = 1 << 23
_BITS = 44


def discounts(n: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discount of each count, from how many counts are 1, 2, 3 and 4."""
    once, twice, thrice, four = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
    base = once / (once + 2 * twice)
    steps = [1 - 2 * base * twice / once, 2 - 3 * base * thrice / twice, 3 - 4 * base * four / thrice]
    return np.clip(steps, 0.05, [0.95, 1.9, 2.85])[np.minimum(n, 3) - 1]


def pair_slots(words: B.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the first and of the second word of each pair, and the first pair of each document."""
    slots = (words.hash % np.uint64(SLOTS)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(np.maximum(words.per_doc - 1, 0))])
    at = B.ranges(words.first[:-1], np.diff(first))
    return slots[at], slots[at + 1], first


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpack(value: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(value.as_buffer()), kind)


def log_chances(codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log of the discounted count of each code, where a code stands in several places, ``times`` often in each."""
    keys = np.sort(codes.astype(np.uint64) << np.uint64(32) | np.arange(len(codes), dtype=np.uint64))
    place, keys = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), (keys >> np.uint64(32)).astype(np.uint32)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    n = np.add.reduceat(times[place], starts, dtype=np.int64) if len(starts) else starts
    out = np.empty(len(codes), np.float32)
    out[place] = np.repeat(np.log(n - discounts(n)), np.diff(np.append(starts, len(keys))))
    return out


def pair_scores(keyed: DataFrame, pairs: int) -> DataFrame:
    """For each different text of the rows (key, text), the summed log of its pairs' discounted counts: (key, pair_score).

    ``pairs`` is about how many word pairs all texts hold; it decides the number of ranges.  Texts travel as blocks: a
    range gets the block's hashes in it and answers with one sum for each text of the block.
    """
    ranges = pairs // RANGE_PAIRS + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.steps(batch, "text"):
                words = B.words(B.Texts.of(part.column("text")))
                codes, first = B.ngrams(words.hash, words.first, 2)
                doc = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(first))
                found, times = np.unique(doc << np.uint64(_BITS) | codes >> np.uint64(64 - _BITS), return_counts=True)
                doc, codes = (found >> np.uint64(_BITS)).astype(np.int64), found & np.uint64((1 << _BITS) - 1)
                # The high bits choose the range, the low ones tell its pairs apart.
                part_of = ((codes >> np.uint64(_BITS - 20)) * np.uint64(ranges) >> np.uint64(20)).astype(np.int64)
                order = np.argsort(part_of, kind="stable")
                edges = np.searchsorted(part_of[order], np.arange(ranges + 1))
                keys = b"".join(part.column("key").to_pylist())
                block = hashlib.md5(keys).digest()
                rows = []
                for i in range(ranges):
                    at = order[edges[i] : edges[i + 1]]
                    rows.append((i, block, _pack(np.bincount(doc[at], minlength=len(part)).astype(np.uint32)),
                                 codes[at].astype(np.uint32).tobytes(), _pack(times[at].astype(np.uint32)), None if i else keys))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                                                 ["part", "block", "sizes", "codes", "times", "keys"])

    def look_up(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(c.as_buffer(), np.uint32) for c in table["codes"]]
        chances = log_chances(np.concatenate(codes), np.concatenate([_unpack(t, np.uint32) for t in table["times"]]))
        sums, at = [], 0
        for own, sizes, times in zip(codes, table["sizes"], table["times"]):
            first = np.concatenate([[0], np.cumsum(_unpack(sizes, np.uint32), dtype=np.int64)])
            value = chances[at : at + len(own)].astype(np.float64) * _unpack(times, np.uint32)
            sums.append(_pack(B.sums(value, first).astype(np.float32)))
            at += len(own)
        return pa.table({"block": table["block"], "sums": pa.array(sums, pa.binary()), "keys": table["keys"]})

    def add_up(table: pa.Table) -> pa.Table:
        # Equal blocks, as in a table that repeats its rows, send equal sums.
        known = table["keys"].drop_null()
        keys = known[0].as_py()
        total = sum(_unpack(s, np.float32).astype(np.float64) for s in table["sums"]) / len(known)
        return pa.table({"key": pa.array([keys[i : i + 16] for i in range(0, len(keys), 16)], pa.binary()), "pair_score": total})

    dealt = keyed.select("key", "text").mapInArrow(
        deal, "part int, block binary, sizes binary, codes binary, times binary, keys binary")
    answers = dealt.groupBy("part").applyInArrow(look_up, "block binary, sums binary, keys binary")
    return (answers.groupBy("block").applyInArrow(add_up, "key binary, pair_score double")
            .groupBy("key").agg(F.min("pair_score").alias("pair_score")))
