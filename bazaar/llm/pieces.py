"""SentencePiece encoding with sampled segmentations, and lossless decoding.

All ways to cut a word into vocabulary pieces form a lattice.  Forward filtering sums the weights of the paths that
reach each position; backward sampling then draws pieces from the end in proportion to those sums, which samples a
whole path exactly by its weight.  The draws are hashes of the row's key and the place in the text, so a row gets the
same pieces in every run and on every machine.

Pieces never cross from a word into the next space.  So each distinct word of a batch is filtered once, all of them
side by side, and only the sampling runs over every word of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm import batches as B

MODEL_FILE = "piece_bpe_32k.model"
# Longer steps share more words, and each distinct word is filtered once a step.
STEP_BYTES = 4_000_000
_TABLE_BITS = 20


@dataclass
class Vocabulary:
    """Pieces as bytes with plain spaces, their log weights, and a hash table of all beginnings of pieces."""

    data: np.ndarray
    offsets: np.ndarray
    weight: np.ndarray
    byte_ids: np.ndarray
    longest: int
    hashes: np.ndarray
    ids: np.ndarray
    buckets: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a model file.  Merge ranks, which some models keep as scores, weigh as one over the rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        byte_ids, parts, usable = np.full(256, -1), [], np.zeros(size, bool)
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value] = i
                parts.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                parts.append(b"")
            else:
                parts.append(model.id_to_piece(i).replace("▁", " ").encode())
                usable[i] = True
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so some characters could not be encoded")
        if (scores == np.round(scores)).all():
            scores = -np.log(1 - scores) - np.log(np.log(size) + 0.5772)
        lengths = np.array([len(p) for p in parts])
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        # Every beginning of a piece is in the table: with the piece's id if it is one, else with -1.
        substrings, owner = B.Substrings(data), np.flatnonzero(usable)
        whole = substrings.hash(offsets[owner], offsets[owner + 1])
        start = np.repeat(offsets[owner], lengths[owner])
        hashes = np.unique(substrings.hash(start, B.ranges(offsets[owner], lengths[owner]) + 1))
        ids = np.full(len(hashes), -1)
        ids[np.searchsorted(hashes, whole)] = owner
        buckets = np.searchsorted(hashes >> np.uint64(64 - _TABLE_BITS), np.arange((1 << _TABLE_BITS) + 1))
        return cls(data, offsets, scores, byte_ids, int(lengths.max()), hashes, ids.astype(np.int32), buckets.astype(np.int32))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The table's row with each hash, or -1 where no piece begins so."""
        bucket = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        at, end = self.buckets[bucket], self.buckets[bucket + 1]
        found = np.full(len(hashes), -1, np.int32)
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.hashes[at[left]] == hashes[left]
            found[left[same]] = at[left[same]]
            at[left] += 1
            left = left[~same & (at[left] < end[left])]
        return found


@dataclass
class Lattice:
    """Edges of the lattices of many units.  Node (unit, offset) is ``base[offset] + unit``; edges are sorted by end."""

    base: np.ndarray
    begin: np.ndarray
    piece: np.ndarray
    share: np.ndarray  # of this edge and those before it, in the paths that reach its end; 1 for the last
    first: np.ndarray  # edge of each node


def forward_filter(units: np.ndarray, size: np.ndarray, vocabulary: Vocabulary, sharpness: float) -> Lattice:
    """The lattice of each unit, with the share that each edge has in the paths reaching its end.

    ``units`` holds the bytes of all units, the longest unit first.
    """
    reach = np.searchsorted(-size, -np.arange(size[0] + 2), side="right")  # how many units have each length or more
    base = np.concatenate([[0], np.cumsum(reach[:-1])])
    # One place for each byte, and one for the end of each unit.
    start = np.cumsum(size + 1) - size - 1
    unit = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)
    node = (base[np.arange(len(unit)) - start[unit]] + unit).astype(np.int32)
    room = (start + size)[unit].astype(np.int32) - np.arange(len(unit), dtype=np.int32)
    spaced = np.full(len(unit), 0x20, np.uint8)
    spaced[room > 0] = units
    substrings = B.Substrings(spaced)
    lead = (spaced & 0xC0) != 0x80
    heads = np.flatnonzero(lead)
    # Characters that are no piece by themselves fall back to bytes.
    width = np.zeros(len(unit), np.int8)
    width[heads] = np.diff(np.append(heads, len(unit)))
    known = np.zeros(len(unit), bool)
    at = np.flatnonzero(lead & (room > 0)).astype(np.int32)
    begins, ends, pieces = [], [], []
    for length in range(1, vocabulary.longest + 1):
        at = at[room[at] >= length]
        row = vocabulary.find(substrings.hash(at, at + length))
        some = row >= 0
        at, piece = at[some], vocabulary.ids[row[some]]
        if not len(at):
            break
        hit = at[piece >= 0]
        known[hit[width[hit] == length]] = True
        begins.append(node[hit])
        ends.append(node[hit + length])
        pieces.append(piece[piece >= 0])
    if not known[heads].all():
        lead_of = np.repeat(heads, np.diff(np.append(heads, len(unit))))
        raw = np.flatnonzero(~known[lead_of] & (room > 0))
        begins.append(node[raw])
        ends.append(node[raw + 1])
        pieces.append(vocabulary.byte_ids[spaced[raw]].astype(np.int32))
    # Long pieces come first, as they are drawn most.
    begin, end, piece = (np.concatenate(x[::-1]) for x in (begins, ends, pieces))
    order = np.sort(end.astype(np.int64) << 32 | np.arange(len(end))) & 0xFFFFFFFF
    begin, end, piece = begin[order], end[order], piece[order]
    weight = vocabulary.weight[piece] * sharpness
    total = np.full(base[-1], -np.inf)
    total[: base[1]] = 0.0
    share = np.empty(len(end))
    cuts = np.searchsorted(end, base)
    for low, high in zip(cuts[1:-1], cuts[2:]):
        if low == high:
            continue
        value = total[begin[low:high]] + weight[low:high]
        first = np.flatnonzero(np.diff(end[low:high], prepend=-1))
        total[end[low:high][first]] = np.logaddexp.reduceat(value, first)
        upto = np.cumsum(np.exp(value - total[end[low:high]]))
        before = np.concatenate([[0], upto])[first]
        share[low:high] = upto - np.repeat(before, np.diff(np.append(first, high - low)))
    share[np.append(end[1:] != end[:-1], True)] = 1.0
    return Lattice(base, begin, piece, share, np.searchsorted(end, np.arange(base[-1] + 1)))


def sample(texts: B.Texts, keys: np.ndarray, vocabulary: Vocabulary, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and where each text's begin."""
    sizes = np.diff(texts.offsets)
    if not sizes.any():
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    # Like the library, put a space before each text, so that its first word looks like any other.
    full = np.flatnonzero(sizes)
    data = np.insert(texts.data, texts.offsets[full], 0x20)
    offsets = np.concatenate([[0], np.cumsum(sizes + (sizes > 0))])
    space, line = data == 0x20, data == 0x0A
    opens = line.copy()
    opens[1:] |= space[1:] & ~space[:-1] | line[:-1]
    opens[offsets[full]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(data))
    _, chosen, unit = np.unique(B.span_hashes(data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[chosen]
    order = np.argsort(-size, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    unit, size = rank[unit], size[order]
    lattice = forward_filter(data[B.ranges(start[chosen][order], size)], size, vocabulary, sharpness)
    # Walk back from the end of every unit at once.
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    draw = B.mix(keys[doc].view(np.uint64) + B.mix(np.arange(len(start)) - first[doc]))
    node, open_, walked = lattice.base[size[unit]] + unit, np.arange(len(start)), []
    count = np.zeros(len(start), np.int64)
    while len(open_):
        asked, edge = B.uniform(draw[open_] + np.uint64(len(walked))), lattice.first[node]
        later = np.flatnonzero(lattice.share[edge] < asked)
        while len(later):
            edge[later] += 1
            later = later[lattice.share[edge[later]] < asked[later]]
        walked.append((open_, lattice.piece[edge]))
        count[open_] += 1
        node = lattice.begin[edge]
        on = node >= lattice.base[1]
        open_, node = open_[on], node[on]
    upto = np.cumsum(count)
    out = np.empty(upto[-1], np.int32)
    for back, (units, pieces) in enumerate(walked, 1):
        out[upto[units] - back] = pieces
    return out, np.concatenate([[0], upto])[first]


def spell(ids: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> B.Texts:
    """The texts that pieces stand for.  ``first`` tells where the pieces of each text begin."""
    sizes = np.diff(vocabulary.offsets)[ids]
    data = vocabulary.data[B.ranges(vocabulary.offsets[ids], sizes)]
    upto = np.concatenate([[0], np.cumsum(sizes)])[first]
    some = np.diff(first) > 0
    keep = np.ones(len(data), bool)
    keep[upto[:-1][some]] = False  # the space that encoding put first
    return B.Texts(data[keep], np.concatenate([[0], np.cumsum(np.diff(upto) - some)]))


def encode(docs: DataFrame, model_file: str, key: str = "doc_id", keep: list[str] | None = None, text: str = "text",
           seed: int = 1, sharpness: float = 1.0, checked: bool = False) -> DataFrame:
    """The kept columns as the struct ``row``, and the sampled ``pieces`` of each text as vocabulary ids.

    A higher ``sharpness`` favours the likeliest cut, 0 makes all cuts equally likely.  A null text stays null, an
    empty one has no pieces.  Equal rows get equal pieces.  The file is read where the job starts and sent along.
    With ``checked``, every text is decoded at once, and ``round_trip`` tells whether that gives the same bytes.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def work(column: pa.Array, keys: pa.Array) -> dict[str, pa.Array]:
        texts = B.Texts.of(column)
        found, first = sample(texts, np.asarray(keys), vocabulary.value, sharpness)
        missing = column.is_null() if column.null_count else None
        out = {"pieces": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found), mask=missing)}
        if checked:
            back = spell(found, first, vocabulary.value)
            same = np.array_equal(back.offsets, texts.offsets) and np.array_equal(back.data, texts.data)
            out["round_trip"] = pa.array(np.ones(len(texts), bool) if same else [
                np.array_equal(*(t.data[t.offsets[i] : t.offsets[i + 1]] for t in (back, texts))) for i in range(len(texts))])
        return out

    return B.annotated(docs, work, "pieces array<int>" + ", round_trip boolean" * checked, keep, text, STEP_BYTES,
                       F.xxhash64(F.lit(seed), F.col(key)))


def decode(encoded: DataFrame, model_file: str, pieces: str = "pieces") -> DataFrame:
    """All columns, and the text that the pieces spell as ``decoded``, equal to the encoded one."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])

    def run(parts):
        for batch in parts:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column(pieces)
                count = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
                back = spell(np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(count)]), vocabulary.value)
                texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(back.offsets.astype(np.int32)), pa.py_buffer(back.data))
                if lists.null_count:
                    texts = pc.if_else(lists.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
