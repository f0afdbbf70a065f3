"""SentencePiece encoding and decoding of DataFrames using vectorised BPE merges.

Rows are processed independently within their partitions, so duplicate rows and ids need no special
handling.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from farelane.llm.corpus import repartition_if_small, text_or_empty
from farelane.llm.piece_model import PieceModel
from farelane.llm.ragged import RaggedArray
from farelane.llm.workers import prepare_workers


def broadcast_model(spark: SparkSession, model_path: str) -> Broadcast[PieceModel]:
    """Broadcast the model so executors don't need the file. The vocabulary determines its size."""
    return prepare_workers(spark).sparkContext.broadcast(PieceModel(model_path))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each full text's token `ids`, without BOS or EOS; the array is empty for null or empty text."""
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return model.value.encode(texts).to_lists()

    return repartition_if_small(docs).withColumn("ids", encode_texts(text_or_empty()))


def decode(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` column; null ids and null arrays produce no text."""
    model = broadcast_model(encoded_docs.sparkSession, model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return model.value.decode(RaggedArray.of_lists(ids))

    return encoded_docs.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one UDF; chaining `encode` and `decode` makes Spark encode twice."""
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        fields = [ids.to_lists(), model.value.decode(ids)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    result = encode_and_decode(text_or_empty())
    return repartition_if_small(docs).withColumns(
        {"ids": result["ids"], "decoded": result["decoded"]}
    )
