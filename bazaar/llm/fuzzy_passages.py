"""Passages that documents share with edits: seeds, collinear chains, alignment.

Four-word windows with the smallest hash among ten neighbours are seeds, so most passages are still found when every
sixth of their words was replaced.  All texts that hold a seed are matched with one hub: the text that repeats it most,
then the one with the smallest key.  So a passage in a thousand texts gives a thousand pairs, not a million.  The matches
of a pair form chains in which both places grow; gaps cost, and a Fenwick tree finds the best chain that can come before
each match.  Chains are aligned word by word, over their gaps and beyond their ends.

Two texts can share a passage that none of its seeds' hubs holds.  So all texts of a seed that no common hub links at that
place are compared with each other too, first by the words around the seed, and then aligned like the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B
from bazaar.llm.near_duplicates import text_key
from bazaar.llm.repeated_bytes import sliding_minimum
from bazaar.llm.storage import stored

SEED_WORDS = 4
NEIGHBOURS = 10
MIN_WORDS = 50
IDENTITY = 0.8
# A match is worth its words; each word that a gap skips in either text costs this much, so a seed bridges 30 words.
GAP_COST = SEED_WORDS / 60
# How far an alignment may run beyond the first and last seed of a chain.
SLACK = 80
# How much worse than its best an extension may get before it stops.
DROP = 8
# Texts are aligned by short codes of their words, which keeps what moves between machines small.
CODE_BYTES = 2
# Texts of one seed are compared by so many words on each side of it.
AROUND = 48
# Larger groups of texts with one seed are compared block by block, in tasks of their own.
BLOCK = 1 << 14
# Smaller groups share a task until it holds about so many texts.
TASK_ROWS = 1 << 16
# Pairs that a task compares at once.
STEP_PAIRS = 1 << 17


def _seeds(column: pa.Array) -> dict[str, pa.Array]:
    """Place and hash of each text's seeds.  A text with fewer windows than neighbours still has its smallest."""
    texts = B.Texts.of(column)
    words = B.words(texts)
    hashes, first = B.ngrams(words.hash, words.first, SEED_WORDS)
    at, doc = np.zeros(0, np.int64), np.repeat(np.arange(len(texts)), np.diff(first))
    if len(hashes) >= NEIGHBOURS:
        places = np.arange(len(hashes), dtype=np.uint64)
        chosen = sliding_minimum(hashes >> np.uint64(32) << np.uint64(32) | places, NEIGHBOURS)
        inside = doc[NEIGHBOURS - 1 :] == doc[: len(chosen)]
        at = np.unique(chosen[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < NEIGHBOURS))
    at = np.sort(np.concatenate([at, [first[d] + hashes[first[d] : first[d + 1]].argmin() for d in short]])).astype(np.int64)
    # A seed that a text repeats counts at its first place only, or lists and refrains would match everywhere.
    _, kept, times = np.unique(hashes[at] ^ B.mix(doc[at] + 1), return_index=True, return_counts=True)
    order = np.argsort(kept)
    at, times = at[kept[order]], times[order]
    ends = np.searchsorted(at, first).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array((at - first[doc[at]]).astype(np.int32)), pa.array(hashes[at].view(np.int64)),
                                        pa.array(times.astype(np.int32))], ["at", "seed", "times"])
    return {"seeds": pa.ListArray.from_arrays(pa.array(ends), found)}


def _word_codes(column: pa.Array) -> dict[str, pa.Array]:
    """Two bytes for each word of a text.  Different words look equal once in 65,536 times."""
    texts = B.Texts.of(column)
    words = B.words(texts)
    codes = words.hash.astype(np.uint16)
    return {"words": pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer((words.first * CODE_BYTES).astype(np.int32)), pa.py_buffer(codes)])}


def chains(matches: list[tuple[int, int]], gap_cost: float = GAP_COST) -> list[list[tuple[int, int]]]:
    """Cut the matches (place, other place) of a pair into collinear chains, the best first.

    The score of a chain is its matched words less the cost of its gaps.  As the cost is linear in both places, the best
    predecessor of a match is a maximum over all matches before it in both texts: one look-up in a Fenwick tree.
    Of equally good ones, the straightest chain goes on.
    """
    matches = sorted(set(matches))
    rank = {b: i + 1 for i, b in enumerate(sorted({b for _, b in matches}))}
    tree: list[tuple[float, int, int]] = [(-np.inf, 0, -1)] * (len(rank) + 1)
    score, bend, before = [0.0] * len(matches), [0] * len(matches), [-1] * len(matches)
    waiting: list[int] = []

    def enter(i: int) -> None:
        a, b = matches[i]
        value, at = (round(score[i] + gap_cost * (a + b), 6), -bend[i], i), rank[b]
        while at < len(tree):
            tree[at] = max(tree[at], value)
            at += at & -at

    for i, (a, b) in enumerate(matches):
        # Matches at the same place cannot follow each other.
        while waiting and matches[waiting[0]][0] < a:
            enter(waiting.pop(0))
        best, at = (-np.inf, 0, -1), rank[b] - 1
        while at > 0:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - gap_cost * (a + b)
        if gain > 0:
            c, d = matches[best[2]]
            score[i], before[i] = gain + min(a - c, b - d, SEED_WORDS), best[2]
            bend[i] = bend[best[2]] + abs((a - b) - (c - d))
        else:
            score[i] = SEED_WORDS
        waiting.append(i)
    out, used = [], [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _chained(batches):
    names = ["key", "hub", "a", "b", "size", "other_size", "chain"]
    for batch in batches:
        rows = []
        for key, hub, matches in zip(*(batch.column(c).to_pylist() for c in ("key", "hub", "matches"))):
            for chain in chains([(m["at"], m["other"]) for m in matches]):
                (a, b), (c, d) = chain[0], chain[-1]
                start, other = max(a - SLACK, 0), max(b - SLACK, 0)
                rows.append((key, hub, start, other, c + SEED_WORDS + SLACK - start, d + SEED_WORDS + SLACK - other,
                             np.array(chain, np.int32).tobytes()))
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.binary()] * 2 + [pa.int32()] * 4 + [pa.binary()])], names)


def _extend(same: np.ndarray) -> int:
    """How many of the words ahead belong to the passage: up to the best balance of equal and unequal ones."""
    if not len(same):
        return 0
    balance = np.cumsum(np.where(same, 1, -2))
    peak = np.maximum.accumulate(np.maximum(balance, 0))
    stop = np.flatnonzero(peak - balance > DROP)
    balance = balance[: stop[0]] if len(stop) else balance
    return int(balance.argmax()) + 1 if len(balance) and balance.max() > 0 else 0


def align(x: np.ndarray, y: np.ndarray, chain: np.ndarray) -> tuple[int, int, int, int, int]:
    """Begin and end of the passage in both texts, and its equal words.

    Between two seeds the alignment follows the first one's diagonal, then the second one's, and changes where most
    words agree.
    """
    a, b = chain[0]
    n = min(a, b)
    back = _extend((x[a - n : a] == y[b - n : b])[::-1])
    begin, other = a - back, b - back
    equal = int((x[begin:a] == y[other:b]).sum())
    shift = np.flatnonzero(np.diff(chain[:, 1] - chain[:, 0]))
    for i in shift:
        (c, d), (e, f) = chain[i], chain[i + 1]
        equal += int((x[a:c] == y[b:d]).sum())
        n = min(e - c, f - d)
        one, two = x[c : c + n] == y[d : d + n], x[e - n : e] == y[f - n : f]
        ahead = np.concatenate([[0], np.cumsum(one)])
        behind = np.concatenate([[0], np.cumsum(two[::-1])])[::-1]
        equal += int((ahead + behind).max())
        a, b = e, f
    n = min(len(x) - a, len(y) - b)
    same = x[a : a + n] == y[b : b + n]
    sure = int(chain[-1][0] - a) + SEED_WORDS
    ahead = sure + _extend(same[sure:])
    return begin, a + ahead, other, b + ahead, equal + int(same[:ahead].sum())


def _aligned(batches):
    kinds = [pa.binary()] * 2 + [pa.int32()] * 4 + [pa.float64()]
    names = ["key", "hub", "start", "end", "other_start", "other_end", "identity"]
    for batch in batches:
        rows = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "hub", "a", "b", "x", "y", "chain"))):
            key, hub, a, b, x, y, chain = row
            places = np.frombuffer(chain, np.int32).reshape(-1, 2) - [a, b]
            start, end, other, other_end, equal = align(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), places)
            identity = equal / max(end - start, other_end - other)
            rows.append((key, hub, a + start, a + end, b + other, b + other_end, identity))
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def _around(table: pa.Table) -> np.ndarray:
    """One byte for each word around the seeds, a row for each text; 0 stands beyond the ends of a text."""
    sides = [np.frombuffer(b"".join(table[side].to_pylist()), np.uint16).reshape(-1, AROUND) for side in ("left", "right")]
    codes = np.hstack(sides)
    return np.where(codes == 0, 0, np.maximum(codes & 0xFF, 1)).astype(np.uint8)


def _alike(least: int):
    """Compares the texts of each seed, and yields the places of pairs with at least so many equal words around it."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("seed", "ascending"), ("one", "ascending"), ("two", "ascending"), ("second", "ascending")])
        columns = [table[c].to_numpy() for c in ("seed", "one", "two")]
        second, label, at = (table[c].to_numpy() for c in ("second", "label", "at"))
        x = _around(table)
        y = np.where(x == 0, 255, x)  # what lies beyond the end of both texts is not equal
        n = len(x)
        new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])
        starts = np.flatnonzero(new)
        run_of = np.cumsum(new) - 1
        end = np.append(starts[1:], n)[run_of]
        # Within a block each text meets those after it; of two blocks, each text of the first meets all of the second.
        middle = end - np.add.reduceat(second.astype(np.int64), starts)[run_of]
        begin = np.where(columns[1] == columns[2], np.arange(n) + 1, np.where(second, end, middle))
        size = end - begin
        edges = np.concatenate([[0], np.cumsum(size)])
        found, row = [], 0
        while row < n:
            stop = max(int(np.searchsorted(edges, edges[row] + STEP_PAIRS, side="right")) - 1, row + 1)
            i, j = np.repeat(np.arange(row, stop), size[row:stop]), B.ranges(begin[row:stop], size[row:stop])
            apart = label[i] != label[j]
            i, j = i[apart], j[apart]
            equal = (x[i] == y[j]).view(np.uint64).sum(axis=1)  # eight counts side by side, none above 12
            equal = (equal * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.int32)
            some = equal >= least
            found.append((i[some], j[some], equal[some]))
            row = stop
        i, j, equal = (np.concatenate(c) for c in zip(*found))
        return pa.table({"key": table["key"].take(pa.array(i)), "hub": table["key"].take(pa.array(j)),
                         "at": pa.array(at[i]), "other": pa.array(at[j]), "equal": pa.array(equal)})

    return run


def _unlinked_pairs(found: DataFrame, texts: DataFrame, sound: DataFrame, min_words: int, identity: float) -> DataFrame:
    """Pairs (key, hub, matches) of texts that share a seed, no passage with a common hub there, and most words around it.

    A passage has at least ``min_words * identity`` equal words, so that many stand around its seeds.  Words added or left
    out shift one part of a passage against the other; the equal words of both parts then count together.
    """
    places = found.select("seed", "key", "at").distinct()
    covers = sound.groupBy("key").agg(F.collect_set(F.struct("hub", "start", "end")).alias("covers"))
    hub = F.array_min(F.transform(F.filter("covers", lambda c: (c["start"] <= F.col("at")) & (F.col("at") < c["end"])),
                                  lambda c: c["hub"]))
    labelled = stored(places.join(covers, "key", "left").select("seed", "key", "at", F.xxhash64(F.coalesce(hub, "key")).alias("label")))
    groups = (labelled.groupBy("seed").agg(F.count("*").alias("n"), F.min("label").alias("least"), F.max("label").alias("last"))
              .filter("n > 2 and least < last").select("seed", "n"))
    rows = stored(labelled.join(groups, "seed"))
    tasks = rows.count() // TASK_ROWS + 1

    def side(start: F.Column, size: F.Column) -> F.Column:
        return F.substring("words", start * CODE_BYTES + 1, size * CODE_BYTES)

    width, none = F.lit(AROUND * CODE_BYTES), F.lit(b"\0")
    before = F.least("at", F.lit(AROUND))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    dealt = (rows.join(texts, "key")
             .select("seed", "key", "at", "label", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"),
                     F.lpad(side(F.col("at") - before, before), width, none).alias("left"),
                     F.rpad(side(F.col("at") + SEED_WORDS, F.lit(AROUND)), width, none).alias("right"))
             .withColumn("one", F.least("own", "met")).withColumn("two", F.greatest("own", "met"))
             .withColumn("second", F.col("own") > F.col("one"))
             .withColumn("task", F.when(F.col("n") > BLOCK, F.xxhash64("seed", "one", "two")).otherwise(F.pmod("seed", F.lit(tasks)))))
    needed = int(min_words * identity) - SEED_WORDS
    alike = (dealt.drop("n", "own", "met").groupBy("task")
             .applyInArrow(_alike(needed // 2), "key binary, hub binary, at int, other int, equal int"))
    # The smaller key of a pair stands as its hub.
    ordered = alike.select(F.greatest("key", "hub").alias("key"), F.least("key", "hub").alias("hub"), "equal",
                           F.when(F.col("key") > F.col("hub"), F.struct("at", "other"))
                           .otherwise(F.struct(F.col("other").alias("at"), F.col("at").alias("other"))).alias("match"))
    shifts = (ordered.groupBy("key", "hub", (F.col("match.at") - F.col("match.other")).alias("shift"))
              .agg(F.max("equal").alias("equal"), F.collect_set("match").alias("matches")))
    return (shifts.groupBy("key", "hub").agg(F.sum("equal").alias("equal"), F.flatten(F.collect_list("matches")).alias("matches"))
            .filter(F.col("equal") >= needed).drop("equal"))


def _passages(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Aligned passages of the chained pairs, from the texts' word codes."""

    def part(start: str, size: str) -> F.Column:
        return F.substring("words", F.col(start) * CODE_BYTES + 1, F.col(size) * CODE_BYTES)

    both = (pairs.join(texts, "key").withColumn("x", part("a", "size")).drop("words")
            .join(texts.withColumnRenamed("key", "hub"), "hub").withColumn("y", part("b", "other_size")))
    return both.select("key", "hub", "a", "b", "x", "y", "chain").mapInArrow(
        _aligned, "key binary, hub binary, start int, end int, other_start int, other_end int, identity double")


def passages_of_texts(keyed: DataFrame, min_words: int = MIN_WORDS, identity: float = IDENTITY) -> DataFrame:
    """Aligned passages (key, hub, start, end, other_start, other_end, identity) between different texts (key, text).

    Only passages of at least ``min_words`` words, of which the share ``identity`` is equal.
    """
    found = stored(B.annotated(keyed, _seeds, "seeds array<struct<at int, seed long, times int>>", ["key"]).select("row.key", F.inline("seeds")))
    # Stored, so that the join below deals both sides anew and Spark can split a frequent seed.
    # A text that repeats the seed most comes first: a long run of one word must meet a run that is as long.
    shared = stored(found.groupBy("seed").agg(F.min(F.struct((-F.col("times")).alias("rank"), "key", "at")).alias("hub"),
                                              F.min("key").alias("least"), F.max("key").alias("last"))
                    .filter("least != last").select("seed", F.col("hub.key").alias("hub"), F.col("hub.at").alias("other")))
    pairs = (found.join(shared, "seed").filter("key != hub").groupBy("key", "hub")
             .agg(F.collect_set(F.struct("at", "other")).alias("matches")))
    chained = "key binary, hub binary, a int, b int, size int, other_size int, chain binary"
    linked = stored(pairs.mapInArrow(_chained, chained))
    wanted = linked.select(F.explode(F.array("key", "hub")).alias("key")).distinct()
    texts = stored(B.annotated(keyed.join(wanted.hint("merge"), "key", "left_semi"), _word_codes, "words binary", ["key"])
                   .groupBy("row.key").agg(F.first("words").alias("words")))
    whole = (F.col("end") - F.col("start") >= min_words) & (F.col("identity") >= identity)
    sound = stored(_passages(linked, texts).filter(whole))
    rest = _unlinked_pairs(found.join(shared.select("seed"), "seed", "left_semi"), texts, sound, min_words, identity)
    known = sound.select("key", "hub").unionAll(sound.select("hub", "key")).distinct()
    rest = stored(rest.join(known, ["key", "hub"], "left_anti").mapInArrow(_chained, chained))
    return sound.unionAll(_passages(rest, texts).filter(whole))


def fuzzy_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                   identity: float = IDENTITY) -> DataFrame:
    """Passages (id, start, end, other_id, other_start, other_end, identity), places in words, ends exclusive.

    A passage has at least ``min_words`` words, of which the share ``identity`` is equal in both texts.  Each text
    reports what it shares with the hubs of its seeds; those texts stand as ``other_id``.  Texts that share a passage which
    no common hub links are reported as a pair of their own.  Of rows with exactly one text, the smallest id reports for it, and the others report the whole text as a passage of that id.
    Texts below ``min_words`` words, nulls among them, share nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(text).alias("key"), F.col(text).cast("string").alias("text"))
    sound = passages_of_texts(rows.select("key", "text"), min_words, identity)
    # Chains of one passage that edits have cut apart can end up with the same extent.
    sound = sound.dropDuplicates(["key", "hub", "start", "end"])
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    ids = stored(rows.select("id", "key", size.alias("size")))
    firsts = ids.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.max("size").alias("size"))
    own = (sound.join(firsts.select("key", F.col("first").alias("id")), "key")
           .join(firsts.select(F.col("key").alias("hub"), F.col("first").alias("other_id")), "hub")
           .select("id", "start", "end", "other_id", "other_start", "other_end", "identity"))
    copies = (ids.select("id", "key").join(firsts.filter((F.col("n") > 1) & (F.col("size") >= min_words)), "key")
              .filter("id != first").select("id", F.lit(0).alias("start"), F.col("size").cast("int").alias("end"),
                                            F.col("first").alias("other_id"), F.lit(0).alias("other_start"),
                                            F.col("size").cast("int").alias("other_end"), F.lit(1.0).alias("identity")))
    return own.unionAll(copies)
