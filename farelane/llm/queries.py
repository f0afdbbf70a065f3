"""Report queries over a directory of corpus tables. Each applies one operator to a full table.

The tables are `documents` (doc_id, text), `labels` (doc_id, toxic) and `embeddings` (vec_id,
embedding). Tokenizer files are loaded from `tokenizer_dir`, which defaults to $TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from farelane.llm import piece_coding, toxicity
from farelane.llm.block_search import quantize, top_inner_products
from farelane.llm.corpus import is_held_out, read_table
from farelane.llm.exact_dedup import exact_copies
from farelane.llm.jaccard_join import cluster_near_duplicates
from farelane.llm.packing import pack_documents
from farelane.llm.pii import detect_pii
from farelane.llm.pii_kinds import ENTITY_TYPES
from farelane.llm.substring_dedup import remove_duplicate_substrings
from farelane.llm.token_counts import count_tokens

PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 4096
QUERY_STRIDE = 50


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)


def get_reference_sql(report_name: str) -> str:
    """Return the equivalent DuckDB SQL for a report."""
    return (Path(__file__).parent / "sql" / f"{report_name}.sql").read_text("utf-8")


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents in `data_dir`, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, fit_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(entity_name: str) -> Column:
        return size(F.filter("spans", lambda s: s["kind"] == entity_name)).cast("long")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_spans(entity.name).alias(f"n_{entity.name}")
            for entity in ENTITY_TYPES
            if entity.base
        ],
        sha2(format_spans(F.filter("spans", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed training sequences, with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, up to whitespace."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats from removing all occurrences of duplicate 400-byte substrings."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    zero = lit(0).cast("long")
    return deduped.select(
        "doc_id",
        "n_bytes",
        aggregate("removed", zero, lambda acc, s: acc + s["end"] - s["start"]).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for each id divisible by `QUERY_STRIDE`."""
    vector = quantize(col("embedding"), scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return piece_coding.round_trip(
        read_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
