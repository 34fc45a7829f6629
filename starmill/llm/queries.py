"""Predefined corpus jobs, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding). Jobs that tokenize also take
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.fingerprints import cluster_similar_documents
from starmill.llm.language import train_language_filters
from starmill.llm.near_duplicates import cluster_near_duplicates
from starmill.llm.neighbours import nearest_neighbours
from starmill.llm.packing import bucket_by_length, tokenize_and_chunk
from starmill.llm.passages import deduplicate_passages
from starmill.llm.segmentation import PieceModel
from starmill.llm.sharding import assign_shards
from starmill.llm.toxicity import train_toxicity_model

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequence packing manifest, with each chunk's position and token checksum."""
    chunks_df = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir),
        end_id=END_OF_DOCUMENT,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return bucket_by_length(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def match_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by matching fingerprints, with a similarity threshold of 0.8."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), k=20
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight equal-sized shards, partitioned by language, source and length.

    ``law`` records that shards are balanced by bytes. ``grown_shard`` is null because adding a
    shard would shift the median split points.
    """
    docs_df = read_table(spark, data_dir, "documents")
    sharded_df = assign_shards(docs_df, ["lang", "source", "n_chars"], n_shards=8).drop(
        "digest"
    )
    return sharded_df.selectExpr(
        "* except (shard, slot)",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained without the 20% ``held_out`` split."""
    docs_df = read_table(spark, data_dir, "documents")
    prediction = train_language_filters(docs_df.where(~_is_held_out())).identify()
    return docs_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the ``held_out`` labels."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a similarity of at least 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans."""
    deduplicated_df = deduplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "*",
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) as n_removed_chars",
    )


def sample_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample one SentencePiece segmentation per document and check that it decodes losslessly."""
    model = PieceModel(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs_df = read_table(spark, data_dir, "documents")
    sampled_df = docs_df.select(
        "doc_id", model.sample_checked("text", "doc_id").alias("sample")
    )
    return sampled_df.selectExpr(
        "doc_id",
        "array_size(sample.piece_ids) as n_pieces",
        "sample.piece_ids",
        "sample.lossless",
    )


def _is_held_out() -> Column:
    """Return a predicate for the evaluation split: 20% of ids by hash, plus rows with a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
