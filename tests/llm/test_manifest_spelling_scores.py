"""Manifest proofs, spelling variants and top scores against plain versions, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from bazaar.llm import dataset_manifest as M
from bazaar.llm import spelling_variants as S
from bazaar.llm.top_scores import top_scores

COLUMNS = ["doc_id", "text", "lang"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.fixture()
def rows():
    """Groups of 1, 2, 37 and 5 rows, one of them null, with nulls, repeats, a long text and clashing column names."""
    groups = ["x"] * 1 + ["y"] * 2 + ["z"] * 37 + [None] * 5
    made = [(i, None if i % 7 == 3 else "é漢 " * i, g, "tree", i) for i, g in enumerate(groups)]
    return made + [(50, "long " * 600_000, "z", "tree", 50), made[5], made[5]]


def test_proofs_equal_those_of_a_plain_tree(spark, rows, monkeypatch):
    monkeypatch.setattr(M, "RUN_LEVELS", 2)  # several tiers and runs, as in a large table
    monkeypatch.setattr(M, "RANGE_ROWS", 10)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree string, at long").withColumn(
        "arrived", M.F.when(M.F.col("doc_id") % 5 == 0, "changed").otherwise(M.F.col("text")))
    found = sorted(map(tuple, M.proven_rows(table, COLUMNS, "doc_id", "lang", {"text": "arrived"}).collect()))

    def leaf(i, text, lang) -> str:
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text, lang)])

    groups = {g: sorted((r for r in rows if r[2] == g), key=lambda r: r[0]) for g in (None, "x", "y", "z")}
    trees = {g: tree([leaf(*r[:3]) for r in members]) for g, members in groups.items()}
    top = tree([t[-1][0] for t in trees.values()])
    want = []
    for place, (g, members) in enumerate(groups.items()):
        for i, row in enumerate(members):
            path, end = [], leaf(row[0], "changed" if row[0] % 5 == 0 else row[1], g)
            for levels, at in ((trees[g], i), (top, place)):
                for level in levels[:-1]:
                    beside = level[at ^ 1] if at ^ 1 < len(level) else ""
                    path.append(beside)
                    end = digest(beside, end) if at & 1 else digest(end, beside)
                    at >>= 1
            want.append((row[0], trees[g][0][i], trees[g][-1][0], top[-1][0], digest(*path), end, end == top[-1][0]))
    assert found == sorted(want) and {r[-1] for r in found} == {True, False}


def test_an_empty_table_and_a_single_row_have_proofs(spark):
    schema = "doc_id long, text string, lang string"
    assert M.proven_rows(spark.createDataFrame([], schema), COLUMNS, "doc_id", "lang").count() == 0
    one = M.proven_rows(spark.createDataFrame([(None, None, None)], schema), COLUMNS, "doc_id", "lang").first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] == digest("---") and one["verified"]
    assert one["proof_sha256"] == digest()


def test_the_fewest_missing_nodes_lead_to_the_root():
    assert M.missing_nodes(np.arange(8), 8) == []
    assert M.missing_nodes(np.array([0, 1, 5]), 8) == [(0, 4), (1, 1), (1, 3)]
    assert M.missing_nodes(np.array([8]), 9) == [(3, 0)]  # the last leaf of nine has no neighbour until the top


@pytest.fixture(scope="module")
def prose():
    """Made-up words, many of them one letter apart, some very long, in texts with nulls and other signs."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(3, 9, 900)]
    words += [w[:k] + w[k + 1 :] for w in words for k in [int(rng.integers(len(w)))]] + ["Étage", "étage", "x" * 3000, "x" * 2999]
    picked = rng.choice(words, 12_000, p=(p := rng.random(len(words)) ** 6) / p.sum()).tolist()
    return [None, "", "1 2 3", *(" ".join(picked[i : i + 50]).title() + "_" for i in range(0, len(picked), 50)),
            " ".join(["x" * 3000] * 9 + ["x" * 2999] * 3 + ["Étage"] * 9 + ["étage"] * 3)]


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two words equal."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


@pytest.mark.parametrize("block", [S.INDEX_WORDS, 3])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, prose, monkeypatch, block):
    monkeypatch.setattr(S, "INDEX_WORDS", block)  # small blocks split every bucket, as frequent beginnings do
    monkeypatch.setattr(S, "GROUP_ROWS", 500)
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(prose)], "doc_id long, text string, word string, n int")
    found = {r["word"]: tuple(r)[1:] for r in S.spelling_variants(docs).collect()}
    counts = Counter(w for t in prose for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in others.items() if xs}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert found == {w: (form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 50 and found["étage"][0] == "Étage" and found["x" * 2999][0] == "x" * 3000


def test_spelling_of_no_text(spark):
    assert S.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0


def test_top_scores_equal_a_full_search(spark, monkeypatch):
    from bazaar.llm import top_scores as T

    monkeypatch.setattr(T, "SHARD_NUMBERS", 200)
    monkeypatch.setattr(T, "BLOCK_NUMBERS", 60)
    monkeypatch.setattr(T, "STEP_PAIRS", 64)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=5).round(2).tolist() for i in range(300)}
    vectors |= {i: [1.0, 0.0, 0.0, 0.0, 0.0] for i in range(300, 400)} | {i: rng.integers(0, 2, 5).astype(float).tolist() for i in range(400, 500)}
    vectors |= {500: [0.0] * 5, 501: [1e6] * 5, 502: [2.0, 1.0]}
    odd = [(600, None), (601, [None] + [1.0] * 4), (602, [float("nan")] * 5), (603, [float("inf")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 0, "s") for i, v in [*vectors.items(), *odd, (7, vectors[7])]],
                                  "vec_id long, embedding array<double>, shard int, score string")
    found = sorted(map(tuple, top_scores(table, table.where("vec_id % 20 = 0 or vec_id = 502")).collect()))
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items() if i != 502}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    assert found == sorted(want)
    few = table.where("vec_id < 3")
    assert top_scores(few, few).count() == 6 and top_scores(few, few.limit(0)).count() == 0
    assert top_scores(few.limit(0), few).count() == 0
