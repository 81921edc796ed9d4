"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field that adds what they miss.

The field tags each word as the beginning of a secret, inside one or outside, from the word's shape, the words around
it and how code-like its document is.  It is trained here on documents whose secrets the patterns mark.  Viterbi
decoding finds the best tags.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm import batches as B
from bazaar.llm.storage import stored

# Kind, pattern, group whose length counts, least length.  Case is ignored for ASCII letters of the names only.
PATTERNS = (
    ("assign", re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(rb"[0-9a-f]+"), 0, 32),
)
LEARNED = "learned"
KINDS = [kind for kind, *_ in PATTERNS] + [LEARNED]
MASK = "[SECRET]"

# The field is fitted on about so many distinct texts, chosen by hash, and on so many more that hold a secret: where
# secrets are rare, a draw from all texts would have none.
TRAINING_TEXTS = 15_000
SECRET_TEXTS = 500
OUTSIDE, BEGIN, INSIDE = range(3)
WEIGHT_BITS = 16
WINDOW = 12

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ALNUM = np.array([chr(c).isalnum() and c < 128 or c >= 128 for c in range(256)])
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))


def pattern_spans(texts: B.Texts) -> list[tuple[int, int, int, int]]:
    """(document, start, end, kind) in bytes of the step, from the fixed patterns, ordered by kind and place."""
    raw, found = texts.data.tobytes(), []
    begins = texts.offsets

    def search(kind: int, docs: np.ndarray) -> None:
        _, pattern, group, least = PATTERNS[kind]
        for doc in docs:
            for m in pattern.finditer(raw, begins[doc], begins[doc + 1]):
                if m.end(group) - m.start(group) >= least:
                    found.append((int(doc), m.start(), m.end(), kind))

    # Only documents with a name followed by a sign, or with the letters AKIA, need the slower search.
    hint = re.compile(rb"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]""")
    for kind, pattern in ((0, hint), (1, re.compile(rb"AKIA"))):
        at = np.array([m.start() for m in pattern.finditer(raw)], np.int64)
        search(kind, np.unique(np.searchsorted(begins, at, side="right") - 1))
    start, end = B.runs(_HEX[texts.data], begins)
    long = end - start >= PATTERNS[2][3]
    start, end = start[long], end[long]
    found += [(int(d), int(s), int(e), 2) for d, s, e in zip(np.searchsorted(begins, start, side="right") - 1, start, end)]
    return found


@dataclass
class Tokens:
    """Words with punctuation cut from their ends, and their hashed features (words, fields)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    features: np.ndarray


def tokens(texts: B.Texts) -> Tokens:
    words = B.words(texts, hashed=False)
    data, start, end = texts.data, words.start.copy(), words.end.copy()
    if not len(start):
        return Tokens(start, end, words.first, np.zeros((0, 7), np.int64))
    for _ in range(3):
        start += ~_ALNUM[data[start]] & (end - start > 1)
        end -= ~_ALNUM[data[end - 1]] & (end - start > 1)
    name = B.span_hashes(_LOWER[data], start, end)

    def share(table: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return np.ceil(4 * (upto[end] - upto[start]) / (end - start)).astype(np.uint64)

    length = np.log2(np.minimum(end - start, 16)).astype(np.uint64)  # keys come in many lengths from 16 on
    signs = share(~_ALNUM)
    shape = ((length * np.uint64(5) + share(_DIGIT)) * np.uint64(5) + share(_UPPER)) * np.uint64(5) + signs
    # How much of the document is other than letters and digits tells code and configuration from prose.
    odd = B.sums(~_ALNUM[data], texts.offsets) / np.maximum(np.diff(texts.offsets), 1)
    file = np.repeat(np.minimum(odd * 16, 7).astype(np.uint64), words.per_doc)

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros(len(values), np.uint64)
        if by < 0:
            out[1:] = values[:-1]
            out[words.first[:-1][words.per_doc > 0]] = 0
        else:
            out[:-1] = values[1:]
            out[words.first[1:][words.per_doc > 0] - 1] = 0
        return out

    fields = (shape, name, beside(shape, -1), beside(shape, 1), beside(name, -1), beside(name, 1),
              shape * np.uint64(8) + file)
    hashed = [B.mix(f * np.uint64(8) + np.uint64(i + 1)) >> np.uint64(64 - WEIGHT_BITS) for i, f in enumerate(fields)]
    return Tokens(start, end, words.first, np.stack(hashed, axis=1).astype(np.int64))


def silver_tags(tokens: Tokens, spans: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Tags that the patterns imply."""
    tags = np.zeros(len(tokens.start), np.int8)
    for _, start, end, _ in sorted(spans, key=lambda s: s[1] - s[2]):
        low, high = np.searchsorted(tokens.end, start, side="right"), np.searchsorted(tokens.start, end)
        if high > low and not tags[low:high].any():
            tags[low:high] = INSIDE
            tags[low] = BEGIN
    return tags


@dataclass
class Field:
    """Weights of features by tag, and of steps from tag to tag."""

    emit: np.ndarray
    step: np.ndarray


def fit_field(features: np.ndarray, tags: np.ndarray, rounds: int = 60, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the tags of equally long windows (n, words, fields) by AdaGrad."""
    n, size, _ = features.shape
    emit, step = np.zeros((1 << WEIGHT_BITS, 3)), np.zeros((3, 3))
    sum_emit, sum_step = np.full_like(emit, 1e-8), np.full_like(step, 1e-8)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    flat = features.reshape(-1)
    for _ in range(rounds):
        score = emit[features].sum(axis=2)
        ahead, back = np.empty((n, size, 3)), np.zeros((n, size, 3))
        ahead[:, 0] = score[:, 0]
        for t in range(1, size):
            ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1)
            u = size - 1 - t
            back[:, u] = np.logaddexp.reduce(step + (score[:, u + 1] + back[:, u + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + back - total[:, None, None])
        expected = np.exp(ahead[:, :-1, :, None] + step + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        miss = np.repeat((truth - chance).reshape(-1, 3), features.shape[2], axis=0)
        slope = np.stack([np.bincount(flat, miss[:, k], minlength=len(emit)) for k in range(3)], axis=1) / n - decay * emit
        turn = (pairs - expected.sum(axis=(0, 1))) / n - decay * step
        sum_emit += slope**2
        sum_step += turn**2
        emit += rate * slope / np.sqrt(sum_emit)
        step += rate * turn / np.sqrt(sum_step)
    return Field(emit, step)


def viterbi(score: np.ndarray, step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best tags of each document, from scores (words, 3).

    Where "outside" beats the other tags by more than any two steps could make good, it is the best tag whatever
    stands beside it.  So only the stretches between such words need the recursion, and they are few and short.
    """
    tags = np.zeros(len(score), np.int8)
    if not len(score):
        return tags
    around = step[:, :, None] + step[None, :, :]  # from, here, to
    reach = (around.max(axis=1) - around[:, OUTSIDE]).max()
    spread = (step.max(axis=0) - step[OUTSIDE]).max() + (step.max(axis=1) - step[:, OUTSIDE]).max()
    unsure = score[:, OUTSIDE] - score[:, 1:].max(axis=1) <= max(reach, spread, 0)
    for low, high in zip(*B.runs(unsure, first)):
        best = score[low] + (step[OUTSIDE] if low not in first else 0)
        links = []
        for t in range(low + 1, high):
            options = best[:, None] + step
            links.append(options.argmax(axis=0))
            best = options.max(axis=0) + score[t]
        tag = int((best + (step[:, OUTSIDE] if high not in first else 0)).argmax())
        for t in range(high - 1, low - 1, -1):
            tags[t] = tag
            if t > low:
                tag = int(links[t - low - 1][tag])
    return tags


def learned_spans(texts: B.Texts, field: Field) -> list[tuple[int, int, int, int]]:
    words = tokens(texts)
    score = np.zeros((len(words.start), 3))
    for k in range(words.features.shape[1]):
        score += field.emit[words.features[:, k]]
    tags = viterbi(score, field.step, words.first)
    found, at = [], np.flatnonzero(tags)
    doc = np.searchsorted(words.first, at, side="right") - 1
    for i, d in zip(at, doc):
        if tags[i] == INSIDE and found and found[-1][0] == d and found[-1][4] == i - 1:
            found[-1] = (int(d), found[-1][1], int(words.end[i]), 3, i)
        else:
            found.append((int(d), int(words.start[i]), int(words.end[i]), 3, i))
    return [f[:4] for f in found]


def _holds_secret(column: pa.Array) -> dict[str, pa.Array]:
    texts = B.Texts.of(column)
    hit = np.zeros(len(texts), bool)
    hit[[doc for doc, *_ in pattern_spans(texts)]] = True
    return {"hit": pa.array(hit)}


def training_texts(docs: DataFrame, text: str = "text", most: int = TRAINING_TEXTS,
                   secret: int = SECRET_TEXTS) -> DataFrame:
    """Distinct texts (text, draw): about ``most`` of all, and about ``secret`` of those in which a pattern occurs."""
    drawn = docs.select(F.col(text).cast("string").alias("text"),
                        F.xxhash64(F.lit(5), F.col(text).cast("string")).alias("draw")).filter("text is not null")
    place = F.abs(F.col("draw") / float(2**63))
    share = min(1.0, most / max(docs.count(), 1))
    chosen = place <= share
    if share < 1:
        hits = stored(B.annotated(drawn, _holds_secret, "hit boolean", ["draw"]).filter("hit").select("row.draw").distinct())
        some = hits.filter(place <= secret / max(hits.count(), 1)).collect()  # about as many as asked for
        chosen |= F.col("draw").isin([r["draw"] for r in some])
    return drawn.filter(chosen).dropDuplicates(["draw"])


def train_field(docs: DataFrame, text: str = "text", most: int = TRAINING_TEXTS) -> Field | None:
    """Fit the field on the training texts, in one task.  None if no pattern occurs in any text."""
    chosen = training_texts(docs, text, most)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        rows, marks = [], []
        frame = frame.sort_values("draw")
        for at in range(0, len(frame), 256):
            texts = B.Texts.of(pa.array(frame["text"].iloc[at : at + 256], pa.string()))
            words = tokens(texts)
            if len(words.start) < WINDOW:
                continue
            tags = silver_tags(words, pattern_spans(texts))
            # All words near a secret, and as a contrast every hundredth stretch of the other text.
            begins = np.arange(0, len(tags) - WINDOW + 1, 100 * WINDOW)
            near = np.flatnonzero(tags == BEGIN)
            begins = np.unique(np.clip(np.concatenate([begins, near - WINDOW // 2, near - 2]), 0, len(tags) - WINDOW))
            at_words = begins[:, None] + np.arange(WINDOW)
            rows.append(words.features[at_words])
            marks.append(tags[at_words])
        tags = np.concatenate(marks) if marks else np.zeros((0, WINDOW), np.int8)
        if not tags.any():
            return pd.DataFrame({"emit": [], "step": []})
        field = fit_field(np.concatenate(rows), tags)
        return pd.DataFrame({"emit": [field.emit.tobytes()], "step": [field.step.tobytes()]})

    fitted = chosen.groupBy(F.lit(0).alias("all")).applyInPandas(fit, "emit binary, step binary").first()
    return fitted and Field(np.frombuffer(fitted["emit"]).reshape(-1, 3), np.frombuffer(fitted["step"]).reshape(3, 3))


# Bytes of letters and digits; all of those beyond ASCII count as letters.
WORDLIKE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def uncovered(data: np.ndarray, start: int, end: int, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of a range that no span covers, without white space at their ends.

    Parts without a letter or digit, such as the quotation mark after a value, are no secrets of their own.
    """
    parts = []
    for low, high, _ in [*sorted(spans), (end, end, 0)]:
        a, b = start, min(low, end)
        while a < b and B.SPACE[data[a]]:
            a += 1
        while a < b and B.SPACE[data[b - 1]]:
            b -= 1
        if WORDLIKE[data[a:b]].any():
            parts.append((a, b))
        start = max(start, high)
    return parts


def _code_points(texts: B.Texts, doc: int, places: list[int]) -> list[int]:
    begin, end = texts.offsets[doc], texts.offsets[doc + 1]
    heads = np.cumsum((texts.data[begin:end] & 0xC0) != 0x80)
    return [int(heads[p - begin - 1]) if p > begin else 0 for p in places]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, keep: list[str] | None = None, text: str = "text", masked: bool = False) -> DataFrame:
    """The kept columns as the struct ``row``, and what each text hides.

    ``n_assign``, ``n_access``, ``n_hex`` and ``n_learned`` count the spans of each kind.  ``base_sha256`` is the
    checksum of the pattern spans, ``spans`` lists all as kind:start:end in characters, by start, then kind.  Of a
    learned span, the parts that no pattern span covers count, such as the end of a password after a sign at which the
    pattern stops.  With ``masked``, ``clean`` is the text with every span replaced.  A null text has no spans, and ``clean`` is then null too.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_field(docs, text))
    nothing = hashlib.sha256(b"").hexdigest()

    def work(column: pa.Array) -> dict[str, pa.Array]:
        texts = B.Texts.of(column)
        n, by_doc = len(texts), {}
        for span in pattern_spans(texts):
            by_doc.setdefault(span[0], []).append(span[1:])
        for doc, start, end, kind in learned_spans(texts, model.value) if model.value else ():
            known = by_doc.get(doc, [])
            if parts := uncovered(texts.data, start, end, known):
                by_doc[doc] = known + [(a, b, kind) for a, b in parts]
        counts, sums, lists = np.zeros((len(KINDS), n), np.int64), [nothing] * n, [""] * n
        clean = column.to_pylist() if masked and by_doc else None
        for doc, spans in by_doc.items():
            places = _code_points(texts, doc, [p for s in spans for p in s[:2]])
            spans = sorted(zip(places[::2], places[1::2], [s[2] for s in spans]), key=lambda s: (s[0], s[2]))
            np.add.at(counts[:, doc], [kind for *_, kind in spans], 1)
            sums[doc] = hashlib.sha256(_joined([s for s in spans if s[2] < len(PATTERNS)]).encode()).hexdigest()
            lists[doc] = _joined(spans)
            if masked:
                parts, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        parts += [clean[doc][at:start], MASK]
                    at = max(at, end)
                clean[doc] = "".join(parts) + clean[doc][at:]
        out = {f"n_{kind}": pa.array(c) for kind, c in zip(KINDS, counts)}
        out |= {"base_sha256": pa.array(sums, pa.string()), "spans": pa.array(lists, pa.string())}
        return out | ({"clean": column if clean is None else pa.array(clean, pa.string())} if masked else {})

    fields = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return B.annotated(docs, work, fields + ", clean string" * masked, keep, text)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows with their columns as they were, except that secrets in the text are replaced by a mark."""
    others = [c for c in docs.columns if c != text]
    found = scan_secrets(docs, others, text, masked=True)
    return found.select(*[F.col("clean").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
