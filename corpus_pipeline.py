"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.language import filter_by_language, train_language_filters
from starmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starmill.llm.packing import pack_documents
from starmill.llm.passages import deduplicate_passages
from starmill.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    END_OF_DOCUMENT,
    read_table,
    tokenizer_path,
)
from starmill.llm.toxicity import drop_toxic, train_toxicity_model
from starmill.scratch import materialize_steps


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text matches one of the languages labelled in the corpus.

    Null and empty texts are dropped. Documents without ``lang`` and duplicate rows are evaluated
    like any other row.
    """
    return filter_by_language(docs, train_language_filters(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop the documents it flags, labelled or not.

    Classification uses only the text, so null ids and duplicate rows get no special handling.
    Null and empty texts are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, with one row per id.

    Null and empty texts never count as near duplicates. Rows without an id are deduplicated by text.
    """
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, drop documents with no text left, and update ``n_chars``.

    Rows without an id are ordered last, and duplicate rows have the same passages removed.
    """
    cleaned = deduplicate_passages(docs, spans=None).where(F.col("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into bucketed sequences of token ids; a null text yields only the end token."""
    return pack_documents(
        docs, tokenizer_path(BYTE_PAIR_TOKENIZER), end_id=END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared scratch directory, so losing an executor only
    recomputes part of one stage. Each output is deleted once the next one is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
