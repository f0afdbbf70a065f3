"""Compute exact token counts, encoding large documents in parallel as overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    ceil,
    col,
    every,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.corpus import select_id_and_text, repartition_if_small
from farelane.llm.expressions import let
from farelane.llm.piece_coding import broadcast_model
from farelane.llm.piece_model import PieceModel
from farelane.llm.ragged import to_code_points, counts_to_offsets, sum_by_row
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import materialize

CHUNK_BYTES = 2**15
OVERLAP_BYTES = 64
OVERLAP_GROWTH_FACTOR = 16

# `head` and `tail` cover a chunk's leading and trailing overlaps. They map each stable boundary
# (a byte offset into the document) to the number of tokens that precede it in the chunk.
_ENCODED_CHUNK_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "chunk": pa.int64(),
        "tokens": pa.int64(),
        "head": pa.map_(pa.int64(), pa.int64()),
        "tail": pa.map_(pa.int64(), pa.int64()),
    }
)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return each row's doc_id, n_bytes and n_tokens (the full text's SentencePiece token count).

    Texts longer than `chunk_bytes` are split into chunks that extend `overlap_bytes` into adjacent
    chunks and are encoded independently. Adjacent chunks are spliced at a shared token boundary
    that is provably stable: no vocabulary piece contains the character pair around it. If an
    overlap has no such boundary, the document is retried with larger overlaps, in the worst case as
    a single chunk. The count is therefore independent of the chunk and overlap sizes.

    Null and empty texts have zero tokens. Rows with null or duplicate ids, including fully
    duplicate rows, are counted separately.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("Chunks and overlaps need at least one byte.")
    model = broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        encode = model.value.library.encode
        return pa.array([len(encode(text)) for text in texts.to_pylist()], pa.int64())

    with_sizes = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    is_long = col("n_bytes") > chunk_bytes
    result_dfs = [
        repartition_if_small(with_sizes.where(~is_long)).withColumn(
            "n_tokens", count_tokens_udf("text")
        )
    ]
    with_row_ids = with_sizes.where(is_long).withColumn(
        "row", monotonically_increasing_id()
    )
    pending = long_docs = materialize(with_row_ids, "long-texts")
    while not pending.isEmpty():
        chunk_bytes = max(chunk_bytes, 2 * overlap_bytes)
        encode_chunks = partial(_encode_chunks, model, chunk_bytes, overlap_bytes)
        chunks = _split_into_chunks(pending, chunk_bytes, overlap_bytes).repartition(
            "row", "chunk"
        )
        encoded = chunks.mapInArrow(
            encode_chunks, from_arrow_schema(_ENCODED_CHUNK_SCHEMA)
        )
        merged_counts = materialize(_merge_chunk_counts(encoded), "spliced-counts")
        result_dfs.append(lookup_join(long_docs, merged_counts.where("aligned"), "row"))
        pending = lookup_join(
            long_docs, merged_counts.where("NOT aligned"), "row", "left_semi"
        )
        overlap_bytes *= OVERLAP_GROWTH_FACTOR
    return reduce(
        DataFrame.union, [df["doc_id", "n_bytes", "n_tokens"] for df in result_dfs]
    )


def _split_into_chunks(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    def build_chunk(data: Column, index: Column) -> Column:
        start = greatest(index * size - overlap, lit(0))
        end = least((index + 1) * size + overlap, col("n_bytes"))
        content = substring(data, (start + 1).cast("int"), (end - start).cast("int"))
        return struct(index.alias("chunk"), start.alias("start"), content.alias("data"))

    indices = sequence(lit(0).cast("long"), ceil(col("n_bytes") / size) - 1)
    data = col("text").cast("binary")
    chunks = let(
        data, lambda data: transform(indices, lambda index: build_chunk(data, index))
    )
    return docs.select("row", inline(chunks))


def _encode_chunks(
    model: Broadcast[PieceModel],
    size: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    surfaces = model.value.surfaces
    piece_lengths = sum_by_row(_is_char_start(surfaces.values), surfaces.counts)
    for batch in batches:
        chunks = batch.to_pylist()
        for chunk in chunks:
            num_tokens, offsets, token_idx = _find_stable_boundaries(
                model.value, piece_lengths, chunk["data"]
            )
            chunk["tokens"], offsets = num_tokens, offsets + chunk["start"]
            for side, split_idx in (
                ("head", chunk["chunk"]),
                ("tail", chunk["chunk"] + 1),
            ):
                in_overlap = abs(offsets - split_idx * size) < overlap
                chunk[side] = list(
                    zip(offsets[in_overlap].tolist(), token_idx[in_overlap].tolist())
                )
        yield pa.RecordBatch.from_pylist(chunks, _ENCODED_CHUNK_SCHEMA)


def _find_stable_boundaries(
    model: PieceModel, piece_lengths: np.ndarray, data: bytes
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a chunk's token count, and the byte offset and token index of each stable boundary."""
    # Decoding errors can only come from characters split at the chunk edges.
    text = data.decode(errors="ignore")
    token_lengths = piece_lengths[model.library.encode(text)]
    # Subtract 1 because the first token starts with a space that the model prepends.
    char_offsets = counts_to_offsets(token_lengths)[:-1] - 1
    token_idx = np.flatnonzero((char_offsets > 0) & (token_lengths > 0))
    token_idx = token_idx[
        model.separates(to_code_points(text))[char_offsets[token_idx] - 1]
    ]
    byte_offsets = np.flatnonzero(_is_char_start(np.frombuffer(data, np.uint8)))
    return len(token_lengths), byte_offsets[char_offsets[token_idx]], token_idx


def _is_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum each document's tokens between splice points, and flag whether all chunks aligned."""
    window = Window.partitionBy("row").orderBy("chunk")

    def count_tokens_before_splice(
        side: str, adjacent_offsets: Column, default: Column
    ) -> Column:
        splice_offset = array_min(array_intersect(map_keys(side), adjacent_offsets))
        return when(adjacent_offsets.isNull(), default).otherwise(
            col(side)[splice_offset]
        )

    start = count_tokens_before_splice(
        "head", lag(map_keys("tail")).over(window), lit(0)
    )
    end = count_tokens_before_splice(
        "tail", lead(map_keys("head")).over(window), col("tokens")
    )
    counts_by_doc = encoded.select("row", (end - start).alias("share")).groupBy("row")
    is_aligned = every(col("share").isNotNull())
    return counts_by_doc.agg(
        F.sum("share").alias("n_tokens"), is_aligned.alias("aligned")
    )
