"""Runnable jobs over a folder of landed tables: ``documents``, ``embeddings``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import (
    fuzzy_passages,
    mixing,
    near_duplicates,
    nearest_vectors,
    pieces,
    quality_classifier,
    repeated_bytes,
    secret_scan,
    top_scores,
    warc,
)
from bazaar.llm import quality_rules as quality
from bazaar.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts, perplexities and the verdict of the quality rules for every document."""
    found = quality.quality_rules(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "char_surprise", "word_surprise", "pair_surprise", "order_surprise")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, with its links to other texts and its exact copies."""
    found = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "class_id": "class_doc_id"})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted by source takes from every document."""
    found = mixing.mix_sources(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the ids, by checksum, on which the classifier is measured and never trained."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's quality score for every document, fitted on the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(~held_out())
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels), ["doc_id"])
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a checksum of the pattern matches, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_learned")


def piece_model() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives back the exact text."""
    found = pieces.encode(_table(spark, folder, "documents"), model_file or piece_model(), keep=["doc_id"], checked=True)
    return found.select("row.doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")


def embedding_neighbours(spark: SparkSession, folder: str, factor: float = nearest_vectors.FACTOR) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, by inner product."""
    table = _table(spark, folder, "embeddings")
    found = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 20 = 0"), factor=factor)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty embeddings with the highest integer inner product for every twentieth one."""
    table = _table(spark, folder, "embeddings")
    found = top_scores.top_scores(table, table.filter("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell how each page is stored."""
    files = warc.write_archives(warc.plan_records(_table(spark, folder, "pages")), shared_folder(spark))
    return warc.read_archives(files).select(
        F.expr("try_cast(regexp_extract(record_id, '(-?[0-9]+)$', 1) as bigint)").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '(-?[0-9]+)$', 1) as bigint)").alias("refers_to"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once long repeated byte strings are removed."""
    found = repeated_bytes.remove_repeats(_table(spark, folder, "documents"), ["doc_id"])
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares, perhaps edited, with another one."""
    return fuzzy_passages.fuzzy_passages(_table(spark, folder, "documents")).withColumnsRenamed(
        {"id": "doc_id", "other_id": "other_doc_id"})
