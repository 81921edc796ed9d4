"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

Single words and pairs of neighbours are hashed into a fixed number of weights, once as they are and once by shape
(kinds of characters only), so that a habit such as trailing symbols counts even on words never seen before.
Scoring is a sparse dot product per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B

WEIGHT_BITS = 20
# The model is fitted on at most so many labelled documents, chosen by hash.
TRAINING_ROWS = 12_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.2, 1.0, 0.02, 0.5


def _kinds() -> np.ndarray:
    """Byte values that stand for the kind of each byte: upper case, lower case or beyond ASCII, digit, itself."""
    kind = np.arange(256, dtype=np.uint8)
    kind[ord("A") : ord("Z") + 1] = ord("A")
    kind[ord("a") : ord("z") + 1] = ord("a")
    kind[ord("0") : ord("9") + 1] = ord("0")
    kind[0x80:] = ord("a")
    return kind


KIND = _kinds()


def _shapes(data: np.ndarray, words: B.Words) -> np.ndarray:
    """A number for the kinds of the first and the last three characters of each word."""
    kinds = KIND[data].astype(np.uint64)
    total = kinds[words.start]
    for back in (1, 2, 3):
        at = words.end - back
        total = total << np.uint64(8) | np.where(at >= words.start, kinds[np.maximum(at, 0)], 0)
    return B.mix(total + np.uint64(1))


def features(texts: B.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Weight indices of all documents, and how many each document has, at least one."""
    words = B.words(texts)
    parts, docs = [], []
    for hashes in (words.hash, _shapes(texts.data, words)):
        for n in (1, 2):
            found, first = B.ngrams(hashes, words.first, n)
            parts.append(B.mix(found + np.uint64(n)) >> np.uint64(64 - WEIGHT_BITS))
            docs.append(np.repeat(np.arange(len(texts)), np.diff(first)))
    # The first weight, present in every document, is the intercept.
    parts.append(np.zeros(len(texts), np.uint64))
    docs.append(np.arange(len(texts)))
    doc = np.concatenate(docs)
    order = np.argsort(doc, kind="stable")
    return np.concatenate(parts)[order].astype(np.int64), np.bincount(doc, minlength=len(texts))


def follow_the_leader(rows: list[tuple[np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after FTRL-proximal updates over rows of (indices, label).  Each document has length one in all."""
    z, n = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lead = z[at]
        return np.where(np.abs(lead) <= L1, 0.0, -(lead - np.sign(lead) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for indices, label in rows:
            at, count = np.unique(indices, return_counts=True)
            value = count / np.sqrt(len(indices))
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label: str = "quality", text: str = "text",
          most: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the weights on up to ``most`` labelled documents, in one task.

    Documents with contradictory labels are left out.  Without any label, all weights are 0 and every score 0.5.
    """
    draw = F.xxhash64(F.lit(11), id_col)
    clear = (labels.filter(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col)
             .agg(F.min(label).alias("low"), F.max(label).alias("high")).filter("low = high")
             .select(id_col, F.col("low").cast("double").alias("label")))
    chosen = clear.orderBy(draw, id_col).limit(most)
    rows = docs.select(id_col, F.col(text).alias("text")).join(F.broadcast(chosen), id_col)  # at most ``most`` ids

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["draw", "text"], na_position="first")
        found = []
        for at in range(0, len(frame), 256):
            part = frame.iloc[at : at + 256]
            indices, count = features(B.Texts.of(pa.array(part["text"], pa.string(), from_pandas=True)))
            found += zip(np.split(indices, np.cumsum(count)[:-1]), part["label"])
        return pd.DataFrame({"weights": [follow_the_leader(found).tobytes()]})

    fitted = (rows.select(draw.alias("draw"), "text", "label", F.lit(0).alias("all"))
              .groupBy("all").applyInPandas(fit, "weights binary").first())
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros(1 << WEIGHT_BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The kept columns as the struct ``row``, and the probability of label 1 as ``score``.

    A null or empty text gets the score of the intercept alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def work(column: pa.Array) -> dict[str, pa.Array]:
        indices, count = features(B.Texts.of(column))
        first = np.concatenate([[0], np.cumsum(count)])
        margin = B.sums(model.value[indices].astype(np.float64), first) / np.sqrt(np.maximum(count, 1))
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))}

    return B.annotated(docs, work, "score double", keep, text)
