"""Words of whole Arrow batches as NumPy arrays, without a Python loop over documents.

A word is a run of bytes other than space and the controls 0x09-0x0D.  UTF-8 never uses those bytes
inside a longer character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that one step of a task holds as arrays; a longer document is a step of its own.
STEP_BYTES = 2_000_000
_BLOCK = 1_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """Doubles strictly between 0 and 1 from hashed integers."""
    return ((mix(x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


@dataclass
class Texts:
    """Bytes of a run of documents; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """From a string or binary array; null counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
        kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
        _, offsets, data = column.buffers()
        if offsets is None or len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        return cls(raw, at - at[0])


@dataclass
class Words:
    """Words of a run of documents: byte ranges, 64-bit hashes, and the first word of each document."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_doc)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values, where a run also ends with its document."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(inside))]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand.

    The ranges must be ordered by start.  Work goes block by block, so memory does not follow the text.
    """
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(start, low + _BLOCK)))
        high = int(end[at:to].max())
        size = 1 << max(10, int(high - low)).bit_length()
        if size not in _powers:
            _powers.clear()
            _powers[size] = tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _INVERSE))
        up, down = _powers[size]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[: high - low], out=sums[1:])
        out[at:to] = mix((sums[end[at:to] - low] - sums[start[at:to] - low]) * down[start[at:to] - low])
        at = to
    return out


class Substrings:
    """Hashes of any byte ranges of one short array, equal to those of :func:`span_hashes`."""

    def __init__(self, data: np.ndarray):
        up, self.down = (np.cumprod(np.full(len(data) + 1, b, np.uint64)) for b in (_BASE, _INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)


def words(texts: Texts, hashed: bool = True) -> Words:
    start, end = runs(~SPACE[texts.data], texts.offsets)
    first = np.searchsorted(start, texts.offsets)
    return Words(start, end, first, span_hashes(texts.data, start, end) if hashed else np.zeros(0, np.uint64))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows within documents, and the first window of each document."""
    count = np.maximum(np.diff(first) - n + 1, 0)
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = (total + hashes[at + k]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total), begin


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each document."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one document."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def by_step(work: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text",
            limit: int = STEP_BYTES) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``work`` to bounded parts of each batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, column, limit):
                if (out := work(part)) is not None:
                    yield out

    return run


def annotated(docs: DataFrame, work: Callable[[pa.Array], dict[str, pa.Array]], fields: str,
              keep: list[str] | None = None, text: str = "text", limit: int = STEP_BYTES,
              key: F.Column | None = None) -> DataFrame:
    """The rows of ``docs`` with columns that ``work`` derives from their texts, a bounded part at a time.

    The kept columns (all, unless named) come back inside the struct ``row``, so that no name of theirs can
    clash with the new ``fields``.  ``row.*`` restores them.  With a ``key`` expression, ``work`` gets its values too.
    """
    names = docs.columns if keep is None else keep
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row") if names else F.struct(F.lit(0)).alias("row"),
                        F.col(text).cast("string").alias("text"), *([] if key is None else [key.alias("key")]))
    keyed = key is not None
    schema = T.StructType([inner.schema["row"], *T._parse_datatype_string(fields).fields])

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        made = work(part.column("text"), *([part.column("key")] if keyed else []))
        return pa.RecordBatch.from_arrays([part.column("row"), *made.values()], ["row", *made])

    return inner.mapInArrow(by_step(run, limit=limit), schema)
