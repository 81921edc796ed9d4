"""Near-duplicate documents by weighted MinHash.

A document is a set of five-word shingles, each weighted by how often it occurs.  ProbMinHash gives every shingle a
Poisson process whose rate is its weight; each arrival falls into a random register, and a register keeps the
shingle that reached it first.  Two documents agree in a register with the probability Jaccard similarity of their
weights.  A shingle stops as soon as its next arrival is later than the latest register.

Runs of registers form bands.  Links are judged by the share of common shingles, however often each occurs, so a
document with repeated shingles also gets the bands of the sketch in which every shingle weighs one.  Without repeats
both sketches are the same.  Documents that share a band are compared with a few hubs of that band, by the exact
share of common shingles, and links join into classes.

A large band group that then still spans several classes, such as pages built on one template, goes on to an exact
search: two similar texts always share one of their rarest shingles, so the texts of such groups are joined on those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm import batches as B
from bazaar.llm.components import components
from bazaar.llm.storage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# At similarity 0.8 a pair misses all 25 bands of five registers once in 20,000 times.
BANDS, BAND_ROWS = 25, 5
# So many members of each band group serve as hubs; smaller groups are thus compared in full.
HUBS = 6
# The same for texts that share a rare shingle, in the first pass; each further pass takes eight times as many.
RARE_HUBS = 256
# Shingles are ranked by how often their hash slot occurs, so the ranking has a fixed size.  Any ranking gives exact results.
SLOTS = 1 << 18
_ID_BITS = 44


def shingles(texts: B.Texts, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, 44-bit id and count of each distinct shingle; a text of fewer than n words is one shingle."""
    words = B.words(texts)
    windows, first = B.ngrams(words.hash, words.first, n)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < n))
    if len(short):
        whole = np.zeros(len(texts), np.uint64)
        for k in range(n - 1):
            some = short[words.per_doc[short] > k]
            whole[some] = B.mix(whole[some] + words.hash[words.first[some] + k])
        doc, windows = np.concatenate([doc, short]), np.concatenate([windows, whole[short]])
    keys, count = np.unique((doc.astype(np.uint64) << np.uint64(_ID_BITS)) | (windows >> np.uint64(64 - _ID_BITS)),
                            return_counts=True)
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), count


def prob_min_hash(doc: np.ndarray, ids: np.ndarray, weight: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """The winning element of every register of every document, as an array (n_docs, registers)."""
    reached = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    time, done, count = np.zeros(len(doc)), 0, 1
    while len(doc):
        # Elements of short documents need many arrivals, so each round draws twice as many as the one before.
        draws = ids[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(done, done + count, dtype=np.uint64)
        arrival = time[:, None] + np.cumsum(-np.log(B.uniform(draws)), axis=1) / weight[:, None]
        slot = doc[:, None] * registers + (B.mix(draws ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(reached, slot.ravel(), arrival.ravel())
        won = arrival == reached[slot]
        winner[slot[won]] = np.broadcast_to(ids[:, None], slot.shape)[won]
        latest = reached.reshape(n_docs, registers).max(axis=1)
        time, done, count = arrival[:, -1], done + count, count * 2
        on = time < latest[doc]
        doc, ids, weight, time = doc[on], ids[on], weight[on], time[on]
    return winner.reshape(n_docs, registers)


def band_values(doc: np.ndarray, ids: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """The value of every band of every document, as an array (n_docs, bands); different bands never share a value."""
    won = prob_min_hash(doc, ids, weight.astype(np.float64), n_docs, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), won.shape[:2])
    for k in range(BAND_ROWS):
        band = B.mix(band + won[:, :, k])
    return band


def _bands(column: pa.Array) -> dict[str, pa.Array]:
    texts = B.Texts.of(column)
    doc, ids, count = shingles(texts)
    weighted = band_values(doc, ids, count, len(texts))
    plain, repeats = weighted.copy(), np.zeros(len(texts), bool)
    repeats[doc[count > 1]] = True
    some, place = repeats[doc], np.cumsum(repeats) - 1
    plain[repeats] = band_values(place[doc[some]], ids[some], np.ones(int(some.sum())), int(repeats.sum()))
    full = np.bincount(doc, minlength=len(texts)) > 0
    wanted = np.hstack([np.broadcast_to(full[:, None], weighted.shape), weighted != plain])
    ends = np.concatenate([[0], np.cumsum(wanted.sum(axis=1))]).astype(np.int32)
    return {"bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.hstack([weighted, plain])[wanted].view(np.int64)))}


def _shingle_lists(column: pa.Array) -> dict[str, pa.Array]:
    texts = B.Texts.of(column)
    doc, ids, _ = shingles(texts)
    ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32) * 4
    low = ids.astype(np.uint32)  # enough to tell the shingles of two texts apart
    return {"ids": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(low)])}


def _compare(batches):
    for batch in batches:
        same = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            same.append(common / max(len(both) - common, 1))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(same, pa.float64())],
                                         ["a", "b", "similarity"])


def text_key(text: str = "text") -> F.Column:
    """A 16-byte key of a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def _slot(ids: np.ndarray) -> np.ndarray:
    return (B.mix(ids) % np.uint64(SLOTS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many shingles of the column ``text`` fall into each hash slot.  Each task adds up its own texts first."""

    def run(parts):
        total = np.zeros(SLOTS, np.int64)
        for batch in parts:
            for part in B.steps(batch, "text"):
                total += np.bincount(_slot(shingles(B.Texts.of(part.column("text")))[1]), minlength=SLOTS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SLOTS, np.int64)
    total[counted["slot"]] = counted["n"]
    return total


def rarest(texts: B.Texts, frequency: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, id and rank of the rarest shingles of each text, and the number of shingles of every text.

    Two texts with the share ``threshold`` of common shingles have one of these in common.
    """
    doc, ids, _ = shingles(texts)
    order = np.lexsort((ids, frequency[_slot(ids)], doc))
    size = np.bincount(doc, minlength=len(texts))
    at = np.arange(len(doc)) - np.searchsorted(doc, doc)
    few = at <= (size - np.ceil(threshold * size - 1e-9))[doc]
    return doc[few], ids[order][few], at[few], size


def _similar(keyed: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of keys whose texts share enough shingles, with their similarity."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    # Dealing both sides out by key costs the same share of the input at every size, unlike a broadcast that ends at some.
    lists = stored(B.annotated(keyed.join(wanted.hint("merge"), "key", "left_semi"), _shingle_lists, "ids binary", ["key"])
                   .groupBy("row.key").agg(F.first("ids").alias("ids")))
    compared = (pairs.join(lists.select(F.col("key").alias("a"), F.col("ids").alias("x")), "a")
                .join(lists.select(F.col("key").alias("b"), F.col("ids").alias("y")), "b")
                .select("a", "b", "x", "y").mapInArrow(_compare, "a binary, b binary, similarity double"))
    return compared.filter(F.col("similarity") >= threshold)


def _classes(links: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The class of each text that has a link, but for the roots themselves: (key, root).

    With the classes ``before``, only the links between those are followed.
    """
    if before is None:
        return components(links).select(F.col("node").alias("key"), "root")
    for end in ("a", "b"):
        links = (links.join(before.withColumnRenamed("key", end), end, "left")
                 .withColumn(end, F.coalesce("root", end)).drop("root"))
    joined = components(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return stored(before.join(joined, "root", "left").select("key", F.coalesce("top", "root").alias("root"))
                  .unionAll(joined.select("root", "top")))


def _rooted(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members (value, key, ...) of groups that span several classes, with their class ``root``."""
    known = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    split = known.groupBy("value").agg(F.min("root").alias("least"), F.max("root").alias("last")).filter("least < last")
    return known.join(split.select("value"), "value", "left_semi")


def _join_by_rare_shingles(keyed: DataFrame, links: DataFrame, roots: DataFrame,
                           threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links and classes, with the links that were missing between classes of the texts (key, text).

    Texts that share a rare shingle are compared with some of them, then with more, as long as they span several
    classes and not all have been compared.  Two shingles at ranks i and j leave room for so many common ones after
    them; pairs without enough room are never compared.
    """
    frequency = keyed.sparkSession.sparkContext.broadcast(shingle_frequencies(keyed))

    def work(column: pa.Array) -> dict[str, pa.Array]:
        texts = B.Texts.of(column)
        doc, ids, at, size = rarest(texts, frequency.value, threshold)
        ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays([pa.array(ids.view(np.int64)), pa.array(at.astype(np.int32)),
                                            pa.array(size[doc].astype(np.int32))], ["value", "at", "size"])
        return {"rare": pa.ListArray.from_arrays(pa.array(ends), found)}

    rare = B.annotated(keyed, work, "rare array<struct<value long, at int, size int>>", ["key"]).select("row.key", F.inline("rare"))
    groups = rare.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    rare = stored(stored(rare).join(groups, "value"))
    before, reach = 0, RARE_HUBS
    largest = rare.agg(F.max("n")).first()[0] or 0
    while before < largest:
        members = stored(_rooted(rare.filter(F.col("n") > before), roots))
        rank = F.row_number().over(Window.partitionBy("value").orderBy("key"))
        hubs = (members.withColumn("rank", rank).filter(F.col("rank") <= reach).filter(F.col("rank") > before)
                .select("value", F.col("key").alias("hub"), F.col("root").alias("hub_root"), F.col("at").alias("hub_at"),
                        F.col("size").alias("hub_size")))
        room = F.least(F.col("size") - F.col("at"), F.col("hub_size") - F.col("hub_at"))
        enough = room >= (F.col("size") + F.col("hub_size")) * (threshold / (1 + threshold)) - 1e-6
        pairs = stored(members.join(hubs, "value").filter((F.col("root") != F.col("hub_root")) & enough)
                       .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct())
        added = stored(_similar(keyed, pairs, threshold))
        links, roots = links.unionAll(added), _classes(added.select("a", "b"), roots)
        before, reach = reach, reach * 8
    return links, roots


def similar_texts(keyed: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, similarity) between keys of different texts, from rows (key, text), and the classes (key, root).

    Links join texts into the right classes, but two texts of one class need not have a link of their own.  Texts
    without a link, and the roots, are not listed among the classes.

    Within a band group, each text is compared with the most central members, not with every other text.  A text is
    central when its groups are large: the original of many edited copies shares a band with most of them, while two
    of the copies often share none.  So copies that are only similar to their original still link up through it.
    """
    sketched = B.annotated(keyed, _bands, "bands array<long>", ["key"])
    distinct = sketched.groupBy("row.key").agg(F.first("bands").alias("bands"))
    bands = stored(distinct.select("key", F.explode("bands").alias("value")))
    groups = bands.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(bands.join(groups, "value"))
    central = shared.groupBy("key").agg(F.sum("n").alias("weight"))
    rank = Window.partitionBy("value").orderBy(F.desc("weight"), "key")
    # Spark cuts each map task's part of a group to the first ranks before the shuffle.
    hubs = (shared.join(central, "key").withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= HUBS)
            .select("value", F.col("key").alias("hub")))
    pairs = stored(shared.join(hubs, "value").filter("key != hub")
                   .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct())
    links = stored(_similar(keyed, pairs, threshold))
    roots = _classes(links)
    unsettled = stored(_rooted(shared.filter(F.col("n") > HUBS), roots).select("key").distinct())
    if unsettled.isEmpty():
        return links, roots
    texts = keyed.join(unsettled.hint("merge"), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    return _join_by_rare_shingles(stored(texts), links, roots, threshold)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """Every row's id with its class: (id, class_id, links, copies).

    ``class_id`` is the smallest id of the class.  ``links`` counts the different texts in the class that were found
    similar to this one, ``copies`` the rows with exactly this text.  Null and empty texts count as the same text.
    Rows with a null id are classed too; a class of such rows only has a null ``class_id``.
    """
    keyed = docs.select(F.col(id_col).alias("id"), text_key(text).alias("key"), F.col(text).alias("text"))
    links, roots = similar_texts(keyed.select("key", "text"), threshold)
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    texts = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    known = stored(texts.join(degree, "key", "left").join(roots, "key", "left")
                   .withColumn("root", F.coalesce("root", "key")))
    classes = known.groupBy("root").agg(F.min("least").alias("class_id"))
    return (keyed.select("id", "key").join(known.join(classes, "root"), "key")
            .select("id", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "copies"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                         threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of near-duplicates: the one with the smallest id, with its columns as they were.

    Texts without a word say nothing about likeness, but equal ones still count as copies.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(id_col).alias("id"),
                        text_key(text).alias("key"), F.col(text).alias("text"))
    _, roots = similar_texts(keyed.select("key", "text"), threshold)
    # The id decides, then the text, so that exactly one text of a class stays.
    least = F.struct(F.col("id").isNull().alias("no_id"), "id")
    best = (keyed.groupBy("key").agg(F.min(least).alias("least"))
            .join(roots, "key", "left").groupBy(F.coalesce("root", "key").alias("root"))
            .agg(F.min(F.struct("least", "key")).alias("best"))
            .select(F.col("best.key").alias("best_key"), F.col("best.least.id").alias("best_id")))
    kept = keyed.join(best, (F.col("key") == F.col("best_key")) & F.col("id").eqNullSafe(F.col("best_id")), "left_semi")
    # Of repeated rows with one id and text, one stays.
    first = F.row_number().over(Window.partitionBy("key", "id").orderBy("key"))
    return kept.withColumn("first", first).filter("first = 1").select("row.*")
