"""Quality rules: surface counts, and perplexity bands under n-gram models counted over the corpus.

Two modified Kneser-Ney models judge a text.  One sees how words are spelled: it counts windows of four characters in
64 classes (each letter of the Latin alphabet is its own class, other characters share a few), so it has at most 64**4
entries and every task holds it.  The other sees how words follow each other: it counts the hashed word pairs of all
documents, grows with the corpus, and stays dealt out by hash range (see :mod:`bazaar.llm.word_pairs`).

A document is rejected when its perplexity under either model is far outside the band of its language: too high for
noise and for words in random order, too low for text that repeats a template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B
from bazaar.llm import word_pairs
from bazaar.llm.near_duplicates import text_key
from bazaar.llm.storage import stored

ORDER = 4
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Distance from the language's median, in robust standard deviations, beyond which a text is rejected.
BAND_WIDTH = 7.0
# The smallest standard deviation, as a share of the median, for languages with few or equal texts.
LEAST_SPREAD = 0.01
# How far above the middle a text's spelling and word order may lie together.
JOINT_WIDTH = 6.0

WINDOWS = 1 << (6 * ORDER)
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _classes() -> np.ndarray:
    """The class, 0 to 63, of each byte value."""
    table = np.full(256, 59, np.uint8)  # controls and symbols without a class of their own
    for i, c in enumerate("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ \n.,"):
        table[ord(c)] = i
    for i, group in enumerate(("0123456789", "!?:;", "'\"()[]{}-")):
        table[[ord(c) for c in group]] = 56 + i
    table[0x80:] = 60 + np.arange(128) % 4
    return table


CLASS = _classes()
IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def window_codes(texts: B.Texts) -> np.ndarray:
    """For each byte, the code of the window that ends there; the newest class has the lowest bits.

    Windows at the start of a document reach into spaces, never into the document before it.
    """
    kinds = CLASS[texts.data].astype(np.uint32)
    codes = kinds.copy()
    blank = np.uint32(CLASS[0x20])
    begins = texts.offsets[:-1]
    for back in range(1, ORDER):
        older = np.full(len(kinds), blank, np.uint32)
        older[back:] = kinds[:-back]
        for ahead in range(back):
            at = begins + ahead
            older[at[at < texts.offsets[1:]]] = blank
        codes |= older << np.uint32(6 * back)
    return codes


def count_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each window code occurs in all texts: (code, n).  Each task adds up its own windows first.

    Codes from ``WINDOWS`` on count the first words of word pairs, by slot.
    """

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WINDOWS + word_pairs.SLOTS, np.int64)
        for batch in parts:
            for part in B.steps(batch, "text"):
                texts = B.Texts.of(part.column("text"))
                codes, n = np.unique(window_codes(texts), return_counts=True)
                total[codes] += n
                total[WINDOWS:] += np.bincount(word_pairs.pair_slots(B.words(texts))[0], minlength=word_pairs.SLOTS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["code", "n"])

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "code int, n long")
    return found.groupBy("code").agg(F.sum("n").alias("n"))


def kneser_ney(codes: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order, lowest first: sorted codes, their log probabilities, sorted contexts, and their log back-off weights.

    Orders below the highest count the distinct classes seen before a window instead of its occurrences.
    """
    order = np.argsort(codes)
    levels = [(codes[order].astype(np.uint32), n[order])]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, np.unique(levels[0][0] & np.uint32((1 << 6 * size) - 1), return_counts=True))
    model, below = [], None
    for size, (keys, count) in enumerate(levels, 1):
        discount = word_pairs.discounts(count)
        contexts, of = np.unique(keys >> np.uint32(6), return_inverse=True)
        total = np.bincount(of, count)
        left = np.bincount(of, discount) / total
        if below is None:
            shorter = np.full(len(keys), 1 / 64)
        else:
            shorter = below[1][np.searchsorted(below[0], keys & np.uint32((1 << 6 * (size - 1)) - 1))]
        chance = (count - discount) / total[of] + left[of] * shorter
        below = (keys, chance)
        model.append((keys, np.log(chance).astype(np.float32), contexts, np.log(left).astype(np.float32)))
    return model


def log_chances(model: list, codes: np.ndarray) -> np.ndarray:
    """Natural log probability of the newest class of each window given the older ones."""
    out = np.zeros(len(codes), np.float32)
    open_ = np.arange(len(codes))
    for size in range(len(model), 0, -1):
        keys, chance, contexts, left = model[size - 1]
        asked = codes[open_] & np.uint32((1 << 6 * size) - 1)
        at = np.minimum(np.searchsorted(keys, asked), max(len(keys) - 1, 0))
        hit = keys[at] == asked if len(keys) else np.zeros(len(asked), bool)
        out[open_[hit]] += chance[at[hit]]
        open_, asked = open_[~hit], asked[~hit] >> np.uint32(6)
        if not len(open_):
            return out
        if len(keys):
            at = np.minimum(np.searchsorted(contexts, asked), len(contexts) - 1)
            out[open_] += np.where(contexts[at] == asked, left[at], 0)
    out[open_] += np.float32(np.log(1 / 64))
    return out


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def surface_counts(texts: B.Texts, words: B.Words) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    data, offsets = texts.data, texts.offsets
    in_words = ~B.SPACE[data] & ((data & 0xC0) != 0x80)
    # Lines that hold a word, each with the document it stands in.
    start, end = B.runs(data != 0x0A, offsets)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    doc = np.searchsorted(offsets, start, side="right") - 1
    salt = B.mix(np.arange(1, len(texts) + 1))
    lines = np.sort(B.span_hashes(data, start, end) ^ salt[doc])
    order = np.argsort(B.span_hashes(data, start, end) ^ salt[doc], kind="stable")
    again = np.zeros(len(doc), np.int64)
    again[order[1:]] = lines[1:] == lines[:-1]
    # A word counts once, however many repeated windows cover it.
    windows, first = B.ngrams(words.hash, words.first, 3)
    hit = np.flatnonzero(_repeated(windows ^ np.repeat(salt, np.diff(first))))
    at = hit + np.repeat(words.first[:-1] - first[:-1], np.diff(first))[hit]
    covered = np.zeros(len(words.start) + 3, np.int64)
    for k in range(3):
        covered[at + k] = 1
    return {
        "n_words": words.per_doc,
        "word_chars": B.sums(in_words, offsets),
        "n_symbols": B.sums(IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(doc, again, minlength=len(texts)).astype(np.int64),
        "n_repeat_words": B.sums(covered, words.first),
    }


def quality_rules(docs: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang",
                  min_words: int = MIN_WORDS, band_width: float = BAND_WIDTH) -> DataFrame:
    """Judge every text.  Returns the kept columns as the struct ``row``, with the counts and verdicts beside it.

    - ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated three-word windows.
    - ``char_surprise``, ``word_surprise``: mean negative log probability per byte and per word, that is,
      the log of the perplexity.  0 for a text without words.
    - ``pair_surprise``: mean negative log probability of a word after the word before it.  0 without word pairs.
    - ``order_surprise``: the same in proportion to how frequent the word is, as rare words are not a fault of order.
    - ``kept``: not ``base_failed``, and the values but ``pair_surprise`` within ``band_width`` robust standard deviations of the
      median of the language.  Spelling and word order that are both somewhat surprising count together: their
      distances above the median may add up to ``JOINT_WIDTH``.  Texts without a language form a group of their own.

    A null text counts as empty and so fails.  An empty table gives an empty result.  Repeated rows each get
    the same verdict.
    """
    counted = count_windows(docs, text).toPandas()  # at most 64**4 rows, and one for each slot
    codes, n = counted["code"].to_numpy(), counted["n"].to_numpy()
    spelling = codes < WINDOWS
    followed = np.ones(word_pairs.SLOTS)
    followed[codes[~spelling] - WINDOWS] = n[~spelling]
    model = docs.sparkSession.sparkContext.broadcast(
        (kneser_ney(codes[spelling], n[spelling]), np.log(followed).astype(np.float32)))

    def work(column: pa.Array) -> dict[str, pa.Array]:
        texts = B.Texts.of(column)
        words = B.words(texts)
        out = surface_counts(texts, words)
        spelled, followed = model.value
        lost = -B.sums(log_chances(spelled, window_codes(texts)).astype(np.float64), texts.offsets)
        some = out["n_words"] > 0
        out["char_surprise"] = np.where(some, lost / np.maximum(np.diff(texts.offsets), 1), 0.0)
        out["word_surprise"] = np.where(some, lost / np.maximum(out["n_words"], 1), 0.0)
        ahead, behind, first = word_pairs.pair_slots(words)
        out["first_words"] = B.sums(followed[ahead].astype(np.float64), first)
        out["second_words"] = B.sums(followed[behind].astype(np.float64), first)
        return {k: pa.array(v) for k, v in out.items()}

    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("kept_row"),
                        F.col(lang).cast("string").alias("lang"), text_key(text).alias("key"), F.col(text).alias("text"))
    scored = stored(B.annotated(named, work, COUNTS + ", char_surprise double, word_surprise double, first_words double, second_words double",
                                ["kept_row", "lang", "key"])
                    .withColumn("base_failed", (F.col("n_words") < min_words)
                                | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    texts = docs.select(text_key(text).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    pairs = stored(word_pairs.pair_scores(texts, int(n[~spelling].sum())))

    def mean(total: F.Column) -> F.Column:
        return F.when(F.col("n_words") > 1, total / (F.col("n_words") - 1)).otherwise(0.0)

    def judged(rows: DataFrame) -> DataFrame:
        return (rows.join(pairs, F.col("row.key") == pairs["key"])
                .withColumn("pair_surprise", mean(F.col("first_words") - F.col("pair_score")))
                .withColumn("order_surprise", F.col("pair_surprise") + mean(F.col("second_words"))))

    measures = ["char_surprise", "word_surprise", "order_surprise"]
    sound = judged(scored.filter(~F.col("base_failed"))).select(F.col("row.lang").alias("band_lang"), *measures)
    middle = sound.groupBy("band_lang").agg(
        *[F.percentile_approx(m, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(m) for m in measures])
    # Half the distance between the quartiles is 0.6745 standard deviations of a normal distribution.
    bands = middle.select("band_lang", *[F.struct(
        F.col(m)[1].alias("middle"),
        F.greatest((F.col(m)[2] - F.col(m)[0]) / 2 / 0.6745, F.abs(F.col(m)[1]) * LEAST_SPREAD).alias("spread"),
    ).alias(f"{m}_band") for m in measures])
    away = {m: (F.col(m) - F.col(f"{m}_band.middle")) / F.col(f"{m}_band.spread") for m in measures}
    inside = F.greatest(*[F.abs(x) for x in away.values()]) <= band_width
    inside &= away["char_surprise"] + away["order_surprise"] <= JOINT_WIDTH
    # One row for each language.
    return (judged(scored).join(F.broadcast(bands), F.col("row.lang").eqNullSafe(F.col("band_lang")), "left")
            .select(F.col("row.kept_row").alias("row"), *[c.split()[0] for c in COUNTS.split(", ")], *measures, "pair_surprise",
                    "base_failed", (~F.col("base_failed") & inside).alias("kept")))


def drop_low_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Only the rows that pass :func:`quality_rules`, with their columns as they were."""
    return quality_rules(docs, None, text, lang).filter("kept").select("row.*")
