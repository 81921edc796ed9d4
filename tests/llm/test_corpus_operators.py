"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import gzip
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from bazaar.llm import batches as B
from bazaar.llm import (
    components,
    fuzzy_passages,
    mixing,
    near_duplicates,
    nearest_vectors,
    pieces,
    quality_classifier,
    quality_rules,
    queries,
    repeated_bytes,
    secret_scan,
    warc,
    word_pairs,
)
from bazaar.llm.storage import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, key string"


def prose(seed: int, n: int) -> str:
    """Made-up words, every sentence ending in a full stop."""
    rng = np.random.default_rng(seed)
    parts = ["an", "be", "co", "du", "el", "fi", "go", "ha", "in", "jo"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 4))) + "." * (i % 9 == 8) for i in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 400)
    edited = long.split()
    edited[200] = "changed"
    return [None, "", " \n\t ", "one", long, long, " ".join(edited), prose(2, 300), prose(3, 120) + "\n" + long,
            "spam " * 80, "é漢😀 ▁ a  b\n\nc\x00d", prose(4, 60), "x" * 5000, "line one two\nline one two\n\nline one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows: nulls, repeats, ties, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, len(t or ""), "k", i, "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, *rows[7][1:])], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_words_and_their_hashes(texts):
    found = B.Texts.of(pa.array(texts))
    words = B.words(found)
    want = [WORD.findall(t or "") for t in texts]
    assert words.per_doc.tolist() == [len(w) for w in want]
    by_word = collections.defaultdict(set)
    for word, value in zip([w for ws in want for w in ws], words.hash.tolist()):
        by_word[word].add(value)
    assert all(len(v) == 1 for v in by_word.values()) and len(set(map(tuple, by_word.values()))) == len(by_word)


def test_surface_counts_equal_a_plain_count(docs, nothing):
    for row in quality_rules.quality_rules(docs).collect():
        text = row["row"]["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.drop_low_quality(nothing).collect() == []
    assert quality_rules.drop_low_quality(docs).columns == docs.columns


def test_model_probabilities_add_up_to_one():
    texts = B.Texts.of(pa.array([prose(5, 500)]))
    codes, n = np.unique(quality_rules.window_codes(texts), return_counts=True)
    model = quality_rules.kneser_ney(codes, n)
    for context in (codes[0] >> 6, codes[-1] >> 6, 7):
        asked = (np.uint32(context) << np.uint32(6)) + np.arange(64, dtype=np.uint32)
        assert np.exp(quality_rules.log_chances(model, asked)).sum() == pytest.approx(1, abs=1e-3)


def test_pair_scores_equal_a_plain_count(docs, texts):
    rows = [WORD.findall(r["text"] or "") for r in docs.collect()]
    often = collections.Counter(pair for words in rows for pair in zip(words, words[1:]))
    counts = np.array(list(often.values()))
    less = dict(zip(often, word_pairs.discounts(counts)))
    keyed = docs.select(near_duplicates.text_key().alias("key"), "text")
    found = {bytes(r["key"]): r["pair_score"] for r in word_pairs.pair_scores(keyed, len(counts)).collect()}
    # Each range has discounts of its own, which hardly matter once every pair occurs a hundred times.
    many = {bytes(r["key"]): r["pair_score"] for r in word_pairs.pair_scores(
        keyed.selectExpr("key", "text", "explode(sequence(1, 100))"), 3 * word_pairs.RANGE_PAIRS).collect()}
    assert len(found) == len(many) == len(set(t or "" for t in texts))
    for text in texts:
        key, words = hashlib.md5((text or "").encode()).digest(), WORD.findall(text or "")
        pairs = list(zip(words, words[1:]))
        assert found[key] == pytest.approx(sum(np.log(often[p] - less[p]) for p in pairs), rel=1e-5, abs=1e-5)
        assert many[key] == pytest.approx(sum(np.log(100 * often[p]) for p in pairs), abs=0.03 * len(pairs) + 1e-5)


def test_words_in_random_order_are_rejected(spark):
    # Phrases made up for the test; the last 20 texts are shuffled on purpose.
    rng = np.random.default_rng(12)
    phrases = [prose(i, 5).replace(".", "") for i in range(200)]
    rows = [(i, " ".join(rng.choice(phrases, 40)), "en") for i in range(400)]
    rows += [(1000 + i, " ".join(rng.permutation(rows[i][1].split())), "en") for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.quality_stage(spark, table, "").collect()}
    assert len(kept) >= 396 and not any(i >= 1000 for i in kept)


def test_near_duplicates_form_classes(docs, nothing, texts):
    found = {r["id"]: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {found[i]["class_id"] for i in (4, 5, 6)} == {4}
    assert {found[i]["class_id"] for i in (0, 1)} == {0} and found[4]["copies"] == 3 and found[6]["links"] == 1
    assert {found[i]["class_id"] for i in (7, 8, 9, 11)} == {7, 8, 9, 11}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13]
    assert kept.columns == docs.columns and near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_copies_that_repeat_a_paragraph_are_near_duplicates(spark):
    rows = []
    for i in range(30):
        text = prose(1000 + i, 300)
        rows += [(2 * i, text), (2 * i + 1, text + (" " + " ".join(text.split()[-60:])) * 20)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(60)}


def test_classes_of_a_template_family_equal_a_search_over_all_pairs(spark):
    rng, template = np.random.default_rng(5), prose(50, 300).split()
    rows = []
    for i in range(180):
        words = template.copy()
        for part in rng.choice(24, 2, replace=False):
            words[part * 12 : part * 12 + 8] = prose(int(2000 + part * 200 + rng.integers(0, 200)), 8).split()
        rows.append((i, " ".join(words)))
    shingles = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    root = list(range(len(rows)))
    for i, x in enumerate(shingles):
        for j, y in enumerate(shingles[:i]):
            if len(x & y) >= 0.8 * len(x | y) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 20 < len(set(root)) < 220
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert found == dict(enumerate(root))


def test_sketches_estimate_probability_jaccard():
    ids = np.arange(300, dtype=np.uint64) + np.uint64(10**6)
    x, y = np.ones(300), np.ones(300)
    x[200:], y[:100] = 0, 0  # a third of all elements is common
    y[100:200] = 2
    sketches = [near_duplicates.prob_min_hash(np.zeros(int((w > 0).sum()), int), ids[w > 0], w[w > 0], 1, 4000) for w in (x, y)]
    both = (x > 0) & (y > 0)
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(exact, abs=0.03)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r["node"], r["root"]) for r in components.components(links).collect()} == {
        *((i, 0) for i in range(1, 41)), (101, 100)}


def test_patterns_and_masks(spark, docs):
    # Credentials made up for the test.
    rows = [(1, 'é token = "abcdefgh12" end'), (2, "AKIA" + "Q" * 12), (3, "f" * 32 + " g " + "0" * 31),
            (4, "secret: short Password='longenough' API_KEY=KKEY"), (5, None), (6, "token: secret: abcdefghi")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["row"]["doc_id"]: r for r in secret_scan.scan_secrets(table).collect()}
    assert found[1]["spans"] == "assign:2:21" and found[2]["spans"] == "access:0:16" and found[3]["spans"] == "hex:0:32"
    assert found[4]["n_assign"] == 1 and found[6]["n_assign"] == 0
    assert found[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[1]["base_sha256"] == hashlib.sha256(b"assign:2:21").hexdigest()
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(table).collect()}
    assert masked[1] == 'é [SECRET]" end' and masked[5] is None
    assert secret_scan.mask_secrets(docs.limit(0)).columns == docs.columns


def test_the_field_finds_secrets_that_no_pattern_names():
    # Keys made up for the test: the patterns know 40 hexadecimal digits, the field must also accept 28 of them.
    rng = np.random.default_rng(3)

    def key(n):
        return "".join(rng.choice(list("0123456789abcdef"), n))

    train = B.Texts.of(pa.array([f"{prose(i, 40)} {key(40)} {prose(i + 500, 40)}" for i in range(150)]))
    words = secret_scan.tokens(train)
    tags = secret_scan.silver_tags(words, secret_scan.pattern_spans(train))
    at = np.arange(0, len(tags) - 12, 6)[:, None] + np.arange(12)
    field = secret_scan.fit_field(words.features[at], tags[at])
    test = B.Texts.of(pa.array([f"{prose(i, 30)} {key(28)} {prose(i + 900, 30)}" for i in range(40)] + [prose(77, 500)]))
    found = secret_scan.learned_spans(test, field)
    assert len({f[0] for f in found} - {40}) >= 36 and not any(f[0] == 40 for f in found)


def test_the_field_trains_on_rare_secrets(spark):
    # A key made up for the test, in one of 400 texts, of which a draw of about ten trains the field.
    rows = [(prose(i, 30) + (" " + "0a" * 20 if i == 399 else ""),) for i in range(400)]
    table = spark.createDataFrame(rows, "text string")
    chosen = [r["text"] for r in secret_scan.training_texts(table, most=10).collect()]
    assert rows[399][0] in chosen and len(chosen) < 40
    assert rows[399][0] not in [r["text"] for r in secret_scan.training_texts(table, most=10, secret=0).collect()]
    assert secret_scan.train_field(table, most=10) is not None


def test_the_end_of_a_password_is_masked_too(spark):
    # Passwords made up for the test; the pattern stops at the first "!".
    rows = [(i, f"{prose(i, 30)} password={prose(i + 300, 9).replace(' ', '')[:10]}{'!x$9Q' * (i < 5)} {prose(i + 600, 30)}")
            for i in range(120)]
    masked = secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(masked) == 120 and not any("$9Q" in r["text"] for r in masked)
    data = np.frombuffer(b"ab cd ef gh", np.uint8)
    assert secret_scan.uncovered(data, 0, 11, [(6, 8, 0), (3, 5, 0)]) == [(0, 2), (9, 11)]
    assert secret_scan.uncovered(data, 3, 5, [(0, 8, 0)]) == []
    quoted = np.frombuffer(b'"abcdefgh"$1', np.uint8)
    assert secret_scan.uncovered(quoted, 0, 10, [(1, 9, 0)]) == [] and secret_scan.uncovered(quoted, 0, 12, [(1, 9, 0)]) == [(9, 12)]


def test_viterbi_equals_trying_all_tags():
    rng = np.random.default_rng(4)
    for _ in range(60):
        score, step = rng.normal(0, 2, (6, 3)), rng.normal(0, 1, (3, 3))
        score[:, 0] += rng.choice([0, 9], 6)
        got = secret_scan.viterbi(score, step, np.array([0, 6]))
        value = {t: sum(score[i, x] for i, x in enumerate(t)) + sum(step[a, b] for a, b in zip(t, t[1:]))
                 for t in np.ndindex(*[3] * 6)}
        assert value[tuple(got.tolist())] == pytest.approx(max(value.values()))


def test_mix_meets_its_targets(spark, nothing):
    rng = np.random.default_rng(6)
    rows = [(i, "w " * int(rng.integers(0, 60)), s) for i, s in enumerate(rng.choice(["a", "b", "c", "d"], 800, p=[.1, .3, .3, .3]))]
    table = spark.createDataFrame([*rows, (900, "w " * 30, None)], "doc_id long, text string, source string")
    found = mixing.mix_sources(table).collect()
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r["row"]["source"]] += r["repeats"] * r["size"]
        target[r["row"]["source"]] = r["target"]
        assert 0 <= r["repeats"] <= 3
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items() if s)
    assert target["a"] == 3 * sum(r["size"] for r in found if r["row"]["source"] == "a")
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert sorted(map(str, mixing.mix_sources(table).collect())) == sorted(map(str, found))
    assert mixing.mixed_corpus(nothing).collect() == []


def test_knapsack_fills_the_budget():
    length, available = np.array([3, 7, 50, 1000]), np.array([4, 9, 30, 20])
    for budget in (0, 3, 100, 5001, 21_000, 10**6):
        words = int((length * mixing.choose_counts(length, available, budget)).sum())
        assert words <= budget and budget - words <= (2 if budget < 21_575 else 10**6)


def test_repeated_bytes_equal_a_window_count(docs, nothing, texts):
    rows = repeated_bytes.remove_repeats(docs).collect()
    raw = [(r["row"]["text"] or "").encode() for r in rows]
    often = collections.Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))
    for row, text in zip(rows, raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if often[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        rest = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (row["n_removed"], row["kept"]) == (gone.sum(), rest)
    assert repeated_bytes.remove_repeats(nothing).collect() == []


def test_transform_finds_all_shared_windows():
    rng = np.random.default_rng(7)
    for _ in range(80):
        length = int(rng.integers(2, 9))
        strings = [rng.integers(97, 100, rng.integers(1, 40)).astype(np.uint8) for _ in range(rng.integers(1, 6))]
        often = collections.Counter(bytes(s[i : i + length]) for s in strings for i in range(len(s) - length + 1))
        assert [g.tolist() for g in repeated_bytes.shared_windows(strings, length)] == [
            [often[bytes(s[i : i + length])] > 1 for i in range(len(s) - length + 1)] for s in strings]


def test_archives_round_trip_in_small_ranges(spark):
    rows = [(1, "http://a.example/ x", "y" * 1500), (2, None, "y" * 1500), (3, "http://b.example", None), (4, "http://c.example", "short"),
            (5, "http://c.example", "short"), (2, None, "y" * 1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(warc.plan_records(pages), shared_folder(spark))
    found = warc.read_archives(files, payloads=True, split_bytes=64).collect()
    got = sorted((r["record_id"][-1], r["record_type"], (r["refers_to"] or "-")[-1], r["payload_bytes"], r["payload_digest"]) for r in found)
    digest = {t: hashlib.sha1((t or "").encode()).hexdigest() for *_, t in rows}
    assert got == sorted((str(i), "revisit" if i == 1 else "response", "2" if i == 1 else "-", len(t or ""), digest[t]) for i, _, t in rows)
    assert sum(len(r["payload"]) for r in found) == 2 * 1500 + 10
    path = files.filter("records > 0").first()["path"].removeprefix("file:")
    assert gzip.open(path).read().startswith(b"WARC/1.1")
    assert warc.read_archives(warc.write_archives(warc.plan_records(pages.limit(0)), shared_folder(spark))).count() == 0


def test_edited_passages_are_found(spark, nothing):
    passage = prose(8, 90).split()
    edited = passage[:40] + ["new", "words"] + passage[41:]
    rows = [(1, " ".join([prose(11, 150), *passage, prose(12, 150)])), (2, " ".join([prose(13, 80), *edited, prose(14, 200)])),
            (3, prose(15, 400)), (4, None), (5, ""), (6, prose(16, 70)), (7, prose(16, 70))]
    found = fuzzy_passages.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {frozenset((r["id"], r["other_id"])): r for r in found}
    assert set(pairs) == {frozenset((1, 2)), frozenset((6, 7))}
    r = pairs[frozenset((1, 2))]
    assert 88 <= r["end"] - r["start"] <= 94 and r["identity"] > 0.9
    assert fuzzy_passages.fuzzy_passages(nothing).collect() == []


def test_most_passages_with_every_sixth_word_replaced_are_found(spark):
    rows = []
    for i in range(100):
        passage = prose(1000 + i, 60).split()
        edited = [f"new{k}" if k % 6 == i % 6 else word for k, word in enumerate(passage)]
        rows += [(2 * i, " ".join([prose(2000 + i, 100), *passage, prose(3000 + i, 80)])),
                 (2 * i + 1, " ".join([prose(4000 + i, 50), *edited, prose(5000 + i, 130)]))]
    found = fuzzy_passages.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {frozenset((r["id"], r["other_id"])) for r in found}
    planted = {frozenset((2 * i, 2 * i + 1)) for i in range(100)}
    assert pairs <= planted and len(pairs) >= 90


def test_texts_share_passages_whose_halves_are_common(spark):
    """Each half of a passage stands in many made-up texts, the whole in two only, which few seeds show."""
    rows, planted = [], set()
    for i in range(12):
        halves = prose(6000 + i, 30), prose(7000 + i, 30)
        for k in range(42):
            middle = " ".join(halves) if k < 2 else halves[k % 2]
            rows.append((100 * i + k, " ".join([prose(10_000 + 100 * i + k, 60), middle, prose(20_000 + 100 * i + k, 60)])))
        planted.add(frozenset((100 * i, 100 * i + 1)))
    found = fuzzy_passages.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {frozenset((r["id"], r["other_id"])) for r in found} == planted
    assert len(found) == len(planted) and all(r["end"] - r["start"] >= 60 and r["identity"] > 0.95 for r in found)


def test_long_runs_of_one_word_meet_each_other(spark):
    rows = [(i, f"{prose(20 + i, 60)} {'spam ' * n}{prose(40 + i, 60)}") for i, n in enumerate((20, 80, 70, 25, 15, 30))]
    found = fuzzy_passages.fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {frozenset((r["id"], r["other_id"])) for r in found} == {frozenset((1, 2))}


def test_chains_are_collinear():
    chain = fuzzy_passages.chains([(0, 0), (10, 10), (20, 5), (22, 21), (500, 500)])[0]
    assert chain == [(0, 0), (10, 10), (22, 21)]


def test_classifier_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.document_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in found) > 0.95 * len(found) > 50


def test_classifier_scores_odd_rows(docs, nothing):
    weights = quality_classifier.train(nothing, nothing.selectExpr("doc_id", "1 AS quality"))
    assert {r["score"] for r in quality_classifier.score(docs, weights).collect()} == {0.5}


def test_nearest_vectors_equal_a_full_search(spark):
    rng = np.random.default_rng(9)
    known = rng.normal(size=(700, 8))
    known[100:160] = known[100]  # a frequent vector: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(known)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.filter("vec_id % 20 = 0"), factor=1.0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["id"])
    for i in range(0, 700, 20):
        score = (known * known[i]).sum(axis=1)
        want = [j for j in np.lexsort((np.arange(700), -score)) if j != i][:20]
        assert found[i] == want
    assert set(found) == set(range(0, 700, 20))
    assert nearest_vectors.nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_many_tied_vectors_go_to_the_smaller_ids(spark):
    known = np.random.default_rng(10).permutation([[int(b) for b in f"{i:010b}"] for i in range(1, 1024)])
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(known)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_vectors.nearest_vectors(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["id"])
    for i in range(0, 1023, 50):
        assert found[i] == [j for j in np.lexsort((np.arange(1023), -(known @ known[i]))) if j != i][:20]


def test_relaxed_search_finds_nine_in_ten_neighbours(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = nearest_vectors.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    rows = table.distinct().toPandas()
    ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
    found = queries.embedding_neighbours(spark, folder).groupBy("query_id").agg({"score": "collect_list"}).collect()
    hits = total = 0
    for query, scores in found:
        others = vectors[ids != query] @ vectors[ids == query][0]
        last = np.sort(others)[-20:][0]
        hits, total = hits + sum(s >= last - 1e-9 for s in scores), total + min(20, len(others))
    assert len(found) == (ids % 20 == 0).sum() > 0 and hits >= 0.9 * total


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_decode_to_the_same_text(docs, nothing, model_file):
    encoded = pieces.encode(docs, model_file, checked=True)
    rows = pieces.decode(encoded, model_file).collect()
    assert all(r["decoded"] == r["row"]["text"] and r["round_trip"] for r in rows)
    assert sorted(map(str, encoded.collect())) == sorted(map(str, pieces.encode(docs.repartition(3), model_file, checked=True).collect()))
    assert pieces.encode(nothing, model_file).collect() == []


def test_pieces_are_drawn_by_the_weight_of_the_whole_path(model_file):
    known, n = pieces.Vocabulary.load(model_file), 20_000
    ids, first = pieces.sample(B.Texts.of(pa.array(["abat"] * n)), np.arange(n), known, 0.3)
    drawn = collections.Counter(tuple(ids[a:b].tolist()) for a, b in zip(first, first[1:]))
    weight = {path: np.exp(0.3 * known.weight[list(path)].sum()) for path in drawn}
    total = sum(weight.values())
    assert len(drawn) > 5 and all(abs(drawn[p] / n - w / total) < 0.015 for p, w in weight.items())
