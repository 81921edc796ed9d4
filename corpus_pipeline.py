"""From raw documents to training data: filter, deduplicate, mask secrets, mix and tokenize.

Each stage is a function of (spark, docs, folder) that returns a table.  :func:`run` writes every stage's result to the
shared checkpoint folder and gives it to the next one, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import mixing, near_duplicates, pieces, quality_rules, secret_scan
from bazaar.llm.queries import piece_model
from bazaar.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_low_quality(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def secret_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares of words."""
    return mixing.mixed_corpus(docs)


def piece_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the vocabulary pieces of each text to its other columns, in place of the text that they spell."""
    others = [c for c in docs.columns if c not in ("text", "pieces")]
    return pieces.encode(docs, piece_model(), keep=others).select("row.*", "pieces")


STAGES = [
    ("quality rules", quality_stage),
    ("near-duplicates", near_duplicate_stage),
    ("secrets", secret_stage),
    ("source mix", mixing_stage),
    ("pieces", piece_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
