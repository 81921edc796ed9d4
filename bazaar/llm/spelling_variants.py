"""Groups of words that differ by one letter, so that misspellings lead to the usual form.

Two words with one letter inserted, deleted or replaced share their first or their last half.  Words are therefore dealt
into buckets by these halves, and each bucket gets a bit-sliced index: for every position and letter, one bit per word.
Reading a word letter by letter, a few bit operations keep the sets of all indexed words that agree so far without an
error or with one, 64 words at a time.  The index holds frequent words first, so the lowest bit is the best match.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
# Words of one bucket that are indexed together, and rows of buckets that one group holds.
INDEX_WORDS = 16_384
GROUP_ROWS = 50_000
# Different words that a task counts before it passes them on, and letters of words beside bit sets in one step.
COUNTED_WORDS = 500_000
STEP_LETTERS = 4_000_000


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Occurrences (word, n) of all runs of Latin letters, A to Z in lower case, with ``min_length`` letters or more."""
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def batch(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches):
        seen: Counter = Counter()
        for part in batches:
            for value in part.column(0):
                lowered = (value.as_py() or "").encode().lower().decode()  # lower-cases ASCII letters only
                seen.update(map(itemgetter(0), letters.finditer(lowered)))
                if len(seen) > COUNTED_WORDS:
                    yield batch(seen)
                    seen.clear()
        yield batch(seen)

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def shared_buckets(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Each word in the buckets where it meets every word one letter apart.

    A pair belongs to the shorter length ``m`` of the two, and to the first or last m // 2 letters that they share.  Large
    buckets are split into blocks; each cell pairs one block, as an index, with one block of words to look up.
    """
    length = F.length("word")
    placed = words.withColumn("m", F.explode(F.array(length, length - 1))).filter(F.col("m") >= min_length)
    half = F.expr("cast(m div 2 as int)")
    placed = placed.withColumn("half", F.explode(F.array(
        F.struct(F.lit(False).alias("last"), F.substring("word", F.lit(1), half).alias("letters")),
        F.struct(F.lit(True).alias("last"), F.right("word", half).alias("letters"))))).select("word", "n", "m", "half.*")
    keys = ["m", "last", "letters"]
    blocks = F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("blocks")
    sizes = placed.groupBy(*keys).agg(blocks, F.count("*").alias("words")).filter("words > 1").drop("words")
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.array_distinct(F.concat(
        F.transform(others, lambda b: F.struct(F.col("block").alias("index"), b.alias("asked"))),
        F.transform(others, lambda b: F.struct(b.alias("index"), F.col("block").alias("asked")))))
    return (placed.join(sizes, keys).withColumn("block", block).withColumn("cell", F.explode(cells))
            .select("word", "n", "m", "last", F.xxhash64(*keys, "cell").alias("cell"),
                    (F.col("cell.index") == F.col("block")).alias("indexed"),
                    (F.col("cell.asked") == F.col("block")).alias("asks")))


class BitIndex:
    """Words of one pair length as bits: for each position and letter, the words that have it there."""

    def __init__(self, frame: pd.DataFrame, m: int):
        frame = frame.sort_values(["cell", "n", "word"], ascending=[True, False, True])
        self.words, self.counts, self.m = frame["word"].to_numpy(), frame["n"].to_numpy(), m
        self.cells, first, size = np.unique(frame["cell"].to_numpy(), return_index=True, return_counts=True)
        self.sets = -(-size // 64)
        self.first_set = np.cumsum(self.sets) - self.sets
        place = np.arange(len(frame)) - np.repeat(first, size)
        of = np.repeat(self.first_set, size) + place // 64
        self.first_word = np.zeros(self.sets.sum(), np.int64)
        self.first_word[of[::-1]] = np.arange(len(frame))[::-1]
        bit = np.uint64(1) << (place % 64).astype(np.uint64)
        codes = letter_codes(self.words, m + 1)
        row, at = np.nonzero(codes)
        key = self.key(of[row], at, codes[row, at])
        order = np.argsort(key, kind="stable")
        self.keys, start = np.unique(key[order], return_index=True)
        self.bits = np.bitwise_or.reduceat(bit[row][order], start)
        self.longer, self.all = np.zeros(len(self.first_word), np.uint64), np.zeros(len(self.first_word), np.uint64)
        np.bitwise_or.at(self.all, of, bit)
        np.bitwise_or.at(self.longer, of[codes[:, m] > 0], bit[codes[:, m] > 0])

    def key(self, of: np.ndarray, at, letter: np.ndarray) -> np.ndarray:
        return (of * (self.m + 2) + at) * 256 + letter

    def having(self, of: np.ndarray, at: int, letter: np.ndarray) -> np.ndarray:
        """Words of each bit set with the letter at the position."""
        key = self.key(of, at, letter)
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.bits[place], np.uint64(0))

    def near(self, codes: np.ndarray, of: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Words of each bit set that are one letter from the word beside it.

        All words have the same length.  For those that look by their ``last`` half, words that share the first half
        too are left out.
        """
        equal = self.all[of]
        replaced, longer, shorter = (np.zeros(len(of), np.uint64) for _ in range(3))
        met_before = np.where(last & (self.m < 2), equal, np.uint64(0))
        for i in range(codes.shape[1]):
            letter = codes[:, i]
            here = self.having(of, i, letter)
            shorter = equal | (shorter & self.having(of, i - 1, letter) if i else shorter)
            longer = (longer | equal) & self.having(of, i + 1, letter)
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            if i + 1 == self.m // 2:
                met_before = np.where(last, equal, np.uint64(0))
        if codes.shape[1] == self.m:
            found = (replaced & ~self.longer[of]) | ((longer | equal) & self.longer[of])
        else:
            found = shorter & ~self.longer[of]
        return found & ~met_before


def letter_codes(words: np.ndarray, width: int) -> np.ndarray:
    """Code points of the words as rows of equal width, filled up with 0."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.int64)


def near_words(frame: pd.DataFrame) -> pd.DataFrame:
    """For each word that asks in a cell: how many indexed words are one letter apart, and the best of them."""
    out = []
    for m, part in frame.groupby("m"):
        if not part["indexed"].any():
            continue
        index = BitIndex(part[part["indexed"]], int(m))
        asking = part[part["asks"] & part["cell"].isin(index.cells)]
        for length, some in asking.groupby(asking["word"].str.len()):
            words, cell = some["word"].to_numpy(), np.searchsorted(index.cells, some["cell"].to_numpy())
            codes, last, sets = letter_codes(words, int(length)), some["last"].to_numpy(), index.sets[cell]
            ends, at = np.cumsum(sets), 0
            while at < len(words):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + STEP_LETTERS // int(length), side="right")))
                asked = np.repeat(np.arange(at, to), sets[at:to])
                of = np.arange(len(asked)) - np.repeat(ends[at:to] - sets[at:to] - before, sets[at:to])
                of += index.first_set[cell[asked]]
                found = index.near(codes[asked], of, last[asked])
                hit = np.flatnonzero(found)
                if len(hit):
                    who, first = np.unique(asked[hit], return_index=True)
                    bits = found[hit[first]]
                    lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                    best = index.first_word[of[hit[first]]] + lowest
                    near = np.add.reduceat(np.bitwise_count(found[hit]).astype(np.int64), first)
                    out.append(pd.DataFrame({"word": words[who], "n_near": near, "best": index.words[best],
                                             "best_n": index.counts[best]}))
                at = to
    return pd.concat(out) if out else pd.DataFrame({"word": [], "n_near": [], "best": [], "best_n": []})


def last_forms(forms: DataFrame) -> DataFrame:
    """The end (word, root) of each chain of links (word, form).  Every round doubles the length that a link spans."""
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        links = step.drop("moved")
        if not step.filter("moved").head(1):
            return links


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every frequent word of the texts with the more usual word that it may be a misspelling of.

    Words are maximal runs of Latin letters (A to Z and U+00C0 to U+00FF), A to Z in lower case, with ``min_length``
    letters and ``min_count`` occurrences at least.  Returns (word, form, root, n, n_near, form_n): ``n_near`` words are
    one inserted, deleted or replaced letter away, and ``form`` is the most frequent of them, ties to the smaller word,
    if it occurs at least ``dominance`` times (2 or more) as often, else null.  ``root`` is where the chain of forms ends.

    Null and empty texts have no words, and a table without frequent words gives no rows.  Repeated rows count each time.
    Other columns are ignored.  Texts are read whole and one by one, so a task holds the words of one text at most.
    """
    words = stored(word_counts(docs, text, min_length).filter(F.col("n") >= min_count))
    cells = stored(shared_buckets(words, min_length))
    groups = -(-cells.count() // GROUP_ROWS) or 1
    found = (cells.groupBy(F.pmod("cell", F.lit(groups)).alias("part"))
             .applyInPandas(near_words, "word string, n_near long, best string, best_n long")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("top")))
    usual = -F.col("top.rank") >= F.col("n") * dominance
    joined = stored(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("top.best")).alias("form"),
        F.when(usual, -F.col("top.rank")).alias("form_n")))
    return joined.join(last_forms(joined.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
