"""Remove long byte strings that a corpus repeats, exactly.

A string of 400 bytes that starts at two places is found in three steps.

1. Every 400-byte window picks its anchor: the 200-byte piece in it with the smallest hash.  Equal windows pick equal
   anchors, so only places with a common anchor can repeat each other.  The windows of one anchor lie side by side;
   together they form a context of at most 600 bytes.  Equal contexts become one string with a count.
2. Different contexts of an anchor are joined into texts of bounded size, and their Burrows-Wheeler transform tells
   which windows they share.  Intervals of suffixes are extended backwards, breadth first, which yields the common
   prefixes of neighbouring suffixes by increasing length.  The search stops at 400: neighbours not told apart by then
   share a window.
3. The repeated windows of each text become spans.

No step holds more than one document or one bounded group of contexts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B
from bazaar.llm.near_duplicates import text_key
from bazaar.llm.storage import stored

LENGTH = 400
# The most bytes in one transform: three numbers below it fit into 63 bits, which keeps sorting fast.
TRANSFORM_BYTES = 1 << 20
# Contexts that one task takes on, transform by transform.
TASK_BYTES = 8_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def contexts(texts: B.Texts, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and context hash of each run of windows."""
    data, offsets = texts.data, texts.offsets
    piece = length // 2
    nothing = np.zeros(0, np.int64)
    if len(data) < length:
        return (nothing,) * 5
    substrings, at = B.Substrings(data), np.arange(len(data) - piece + 1)
    hashes = substrings.hash(at, at + piece)
    # The place in the low bits makes the first of equal pieces the smallest.
    chosen = sliding_minimum(hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), length - piece + 1)
    anchor = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.zeros(len(anchor), bool)
    for low, high in zip(offsets[:-1], offsets[1:] - length + 1):
        fits[low : max(low, high)] = True
    opens = fits.copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~fits[:-1]
    starts = np.flatnonzero(opens)
    # Documents that follow each other without a gap never share an anchor, as a window stays in its document.
    ends = np.append(starts[1:], len(fits))
    ends = starts + np.array(np.add.reduceat(fits, starts) if len(starts) else nothing, np.int64) if len(starts) else ends[:0]
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return (doc, starts - offsets[doc], ends - starts, hashes[anchor[starts]].view(np.int64),
            substrings.hash(starts, ends + length - 1).view(np.int64))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    n = len(data)
    bits = np.uint64(21)
    rank = np.zeros(n + 1, np.uint64)
    rank[:n] = data.astype(np.uint64) + np.uint64(1)
    width, place = 1, np.arange(n, dtype=np.uint64)
    while True:
        second = np.zeros(n, np.uint64)
        second[: max(n - width, 0)] = rank[width:n]
        keys = np.sort(((rank[:n] << bits | second) << bits) | place)
        order, pair = (keys & np.uint64((1 << 21) - 1)).astype(np.int64), keys >> bits
        fresh = np.concatenate([[1], pair[1:] != pair[:-1]]).astype(np.uint64)
        width *= 2
        if width >= depth or fresh.all():
            return order
        rank[order] = np.cumsum(fresh)


def shared_windows(strings: list[np.ndarray], length: int = LENGTH) -> list[np.ndarray]:
    """For each string, which of its windows start at another place too, in it or in another string."""
    sizes = np.array([len(s) for s in strings])
    joined = np.zeros(int(sizes.sum() + len(sizes)), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(joined), bool)
    inside[begins + sizes] = False  # a separator, below every byte, ends each string
    # Most texts lack some byte value, so that all bytes can move up by one to make room for the separator.
    values, codes = np.unique(np.concatenate(strings), return_inverse=True)
    symbols = np.zeros(len(joined), np.uint16)
    symbols[inside] = codes + 1
    n = len(joined)
    order = suffix_order(symbols, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    # The transform: what precedes each suffix, and where the suffix that begins with it stands.
    before = symbols[order - 1]
    back = place[order - 1]
    first = symbols[order]
    told = np.zeros(n + 1, bool)  # whether suffixes i - 1 and i are known to differ within the current prefix
    told[[0, n]] = True
    edge = np.flatnonzero(np.diff(first)) + 1
    told[edge] = True
    low, high = np.concatenate([[0], edge]), np.concatenate([edge, [n]])
    for _ in range(1, length):
        if not len(low):
            break
        # One step back from every suffix in the intervals; runs that stay together are the longer intervals.
        size = high - low
        members = B.ranges(low, size)
        source = np.repeat(np.arange(len(low)), size)
        real = before[members] > 0
        moved = np.sort(back[members[real]] << 21 | source[real])
        source, moved = moved & ((1 << 21) - 1), moved >> 21
        cut = np.concatenate([[True], (np.diff(moved) != 1) | (np.diff(source) != 0) | (np.diff(first[moved]) != 0), [True]]) \
            if len(moved) else np.zeros(0, bool)
        at = np.flatnonzero(cut)
        low, high = moved[at[:-1]], moved[at[1:] - 1] + 1
        # An interval whose end is known tells nothing new, nor do its extensions.
        new = ~told[high]
        low, high = low[new], high[new]
        told[high] = True
    same = ~told[1:n]
    shared = np.zeros(n, bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return [shared[b : b + max(s - length + 1, 0)] for b, s in zip(begins, sizes)]


def _windows_of(column: pa.Array) -> dict[str, pa.Array]:
    texts = B.Texts.of(column)
    doc, start, count, anchor, context = contexts(texts)
    ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    fields = {"start": start, "windows": count, "anchor": anchor, "context": context}
    return {"runs": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(v, pa.int64()) for v in fields.values()], list(fields)))}


def _share(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of shared windows in each context, from all contexts of a number of anchors."""
    frame = frame.sort_values(["anchor", "context"])
    sizes = frame["bytes"].str.len().to_numpy() + 1
    groups = np.flatnonzero(np.concatenate([[True], np.diff(frame["anchor"]) != 0, [True]]))
    out, at = [], 0
    while at < len(groups) - 1:
        to, total = at, 0
        while to < len(groups) - 1 and (total := total + sizes[groups[to] : groups[to + 1]].sum()) <= TRANSFORM_BYTES:
            to += 1
        part = frame.iloc[groups[at] : groups[to]]
        for context, shared in zip(part["context"], shared_windows([np.frombuffer(b, np.uint8) for b in part["bytes"]])):
            start, end = B.runs(shared, np.array([0, len(shared)]))
            out += [(context, int(s), int(e)) for s, e in zip(start, end)]
        at = to
    return pd.DataFrame(out, columns=["context", "from", "to"])


def repeated_spans(keyed: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (key, spans) of window starts that the corpus repeats, from rows (key, text)."""
    found = stored(B.annotated(keyed, _windows_of, "runs array<struct<start long, windows long, anchor long, context long>>",
                               ["key"]).select("row.key", F.inline("runs")))
    # Stored, so that the join below deals both sides anew and Spark can split a frequent anchor.
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"))
    runs = stored(found.join(anchors, "anchor", "left_semi"))
    strings = stored(runs.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "windows")).alias("at")))
    size = F.col("at.windows") + length
    groups = strings.groupBy("anchor").agg(F.count("*").alias("strings"), F.sum(size).alias("bytes")).filter("strings > 1")
    mixed = stored(strings.join(groups, "anchor").select("anchor", "context", "at.*", "bytes"))
    # The bytes of the contexts, each from one text that has it.
    wanted = mixed.groupBy("key").agg(F.collect_list(F.struct("anchor", "context", "start", "windows", "bytes")).alias("parts"))
    # Each task keeps one copy of a text before any move, so the copies of a frequent one never meet in one task.
    held = keyed.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key")
    raw = held.select(F.col("text").cast("binary").alias("text"), F.inline("parts")).select(
        "anchor", "context", F.col("bytes").alias("group_bytes"),
        F.substring("text", F.col("start").cast("int") + 1, (F.col("windows") + length - 1).cast("int")).alias("bytes"))
    raw = stored(raw)
    total = raw.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shards = int(total // TASK_BYTES) + 1
    shared = (raw.filter(F.col("group_bytes") <= TRANSFORM_BYTES)
              .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
              .groupBy("shard").applyInPandas(_share, "context long, from long, to long"))
    # Anchors with too many contexts for one transform: their windows are counted one by one instead.
    single = (raw.filter(F.col("group_bytes") > TRANSFORM_BYTES)
              .select("context", F.posexplode(F.transform(
                  F.sequence(F.lit(1), F.length("bytes") - length + 1),
                  lambda i: F.xxhash64(F.substring("bytes", i, F.lit(length))))).alias("from", "window")))
    twice = single.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1")
    counted = single.join(twice, "window", "left_semi").select(
        "context", F.col("from").cast("long").alias("from"), (F.col("from") + 1).cast("long").alias("to"))
    partly = shared.unionAll(counted).groupBy("context").agg(F.collect_list(F.struct("from", "to")).alias("shared"))
    # A context that occurs twice is repeated as a whole.
    states = strings.join(partly, "context", "left").select(
        "anchor", "context", F.when(F.col("n") > 1, F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("at.windows").alias("to"))))
        .otherwise(F.col("shared")).alias("shared")).filter("shared is not null")
    return (runs.distinct().join(states, ["anchor", "context"]).select("key", "start", F.inline("shared"))
            .groupBy("key").agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"),
                                                        (F.col("start") + F.col("to")).alias("to"))).alias("spans")))


def remove_repeats(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The kept columns as the struct ``row``, with what remains of each text once repeated bytes are gone.

    Every byte inside a 400-byte string that also starts at another place, in this or any other row, is removed; all
    strings are judged on the texts as given.  Returns ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept`` (the remaining bytes, which may cut a character) and ``kept_sha256``.  A null text is empty.
    """
    names = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), text_key(text).alias("key"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(rows.select("key", "text"))

    def cut(batches):
        for batch in batches:
            made = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    np.add.at(edges, np.asarray(found.values.field("from")), 1)
                    np.add.at(edges, np.asarray(found.values.field("to")) + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                rest = data[~gone].tobytes()
                made.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), rest,
                             hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), kinds)] if made else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *fields])

    fields = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
    joined = rows.join(spans, "key", "left").select("row", "text", "spans")
    schema = rows.select("row", *[F.lit(None).cast(t).alias(f) for f, t in zip(fields, ["long"] * 3 + ["binary", "string"])]).schema
    return joined.mapInArrow(cut, schema)
