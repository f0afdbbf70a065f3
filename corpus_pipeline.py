"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from farelane.llm.corpus import read_table
from farelane.llm.exact_dedup import drop_exact_copies
from farelane.llm.jaccard_join import drop_near_duplicates
from farelane.llm.packing import pack_documents
from farelane.llm.pii import mask_pii
from farelane.llm.queries import (
    EOS_TOKEN_ID,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
    fit_toxicity_model,
)
from farelane.llm.toxicity import drop_toxic
from farelane.operators.reuse import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Only the text is scored (null is treated as empty), so duplicate rows get the same outcome.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null and empty texts compare equal, null ids sort last, and duplicate rows are kept once.
    """
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles).

    Rows with no words or a null id are retained, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def with_personal_data_masked(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL] and recompute `n_chars` for masked rows.

    All rows are retained, including duplicates, and nulls are preserved.
    """
    nested_df = docs.select("doc_id", "text", struct("*").alias("row"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_masked = col("text") != col("row.text")
        row = row.withField(
            "n_chars", when(is_masked, length).otherwise(col("row.n_chars"))
        )
    return mask_pii(nested_df).select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("pii", with_personal_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
