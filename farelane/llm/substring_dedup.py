"""Byte-level deduplication of long substrings using longest-previous-factor (LPF) arrays.

Texts are split into runs by `find_minimizer_runs`, and only run positions and hashes are shuffled.
A run with a unique minimizer contains no duplicates. Byte-identical runs are duplicates of their
first occurrence. The bytes of the remaining distinct runs are bucketed by minimizer and matched
with a suffix array in `longest_previous_factors`. If a bucket has too many distinct runs for one
task, e.g. at the edges of boilerplate, its runs are split again using longer minimizers, and
finally whole windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from farelane.llm.corpus import select_id_and_text, repartition_if_small
from farelane.llm.expressions import let, prefix_scan, span
from farelane.llm.previous_factors import find_minimizer_runs, longest_previous_factors
from farelane.llm.ragged import RaggedArray, concat_ranges, is_run_start
from farelane.llm.shared_keys import (
    KEY_COLUMNS,
    build_key_columns,
    filter_duplicate_keys,
)
from farelane.llm.workers import iter_batch_slices, prepare_workers
from farelane.operators.joins import lookup_join, salted_join
from farelane.operators.reuse import materialize

MIN_LENGTH = 400
MAX_BUCKET_RUNS = 256
LOT_BYTES = 2**17
BATCH_SUFFIXES = 2**13
BATCH_RUNS = 2**17

# The corpus is ordered by id, nulls last. `version` distinguishes different texts with the same id.
_DOC_KEY = ("doc", "version")
_POSITION_KEY = (*_DOC_KEY, "start")
_WINDOW_SCHEMA = "doc long, version int, start int, windows int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Return doc_id, n_bytes, the maximal `removed` byte spans and the `kept` bytes for each row.

    A byte of UTF-8 text is removed if it is part of a `min_length`-byte substring that also starts
    earlier in the same document or in one with a smaller id. If `keep_first` is false, the first
    occurrence is removed too. Occurrences may overlap, never cross documents, and are matched
    against the original input. Spans may split a multi-byte character. Identical runs are detected
    by comparing two 64-bit hashes.

    Null, empty and short texts are unchanged. Null ids sort last. Duplicate rows share a position,
    so they all count as the first occurrence, but also as duplicates of each other.
    """
    if min(min_length, max_bucket_runs) < 1:
        raise ValueError("min_length and max_bucket_runs must be at least 1.")
    prepare_workers(docs.sparkSession)
    texts = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id",
        coalesce("doc_id", lit(2**63 - 1)).alias("doc"),
        F.hash("text").alias("version"),
        col("text").cast("binary").alias("data"),
    )
    duplicate_dfs = _find_duplicate_windows(
        texts, min_length, keep_first, max_bucket_runs
    )
    byte_span = span(col("start"), col("start") + col("windows") + (min_length - 1))
    merged_spans = _merge_spans(sort_array(collect_set(byte_span))).alias("removed")
    removals = (
        reduce(DataFrame.unionByName, duplicate_dfs)
        .groupBy(*_DOC_KEY)
        .agg(merged_spans)
    )

    with_removals = lookup_join(
        texts, materialize(removals, "removals"), _DOC_KEY, "left"
    )
    return with_removals.select(
        "doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        coalesce(_remove_spans(col("data"), col("removed")), "data").alias("kept"),
    )


def _find_duplicate_windows(
    texts: DataFrame, length: int, keep_first: bool, max_bucket_runs: int
) -> Iterator[DataFrame]:
    """Yield DataFrames with `_WINDOW_SCHEMA` whose union covers every window to remove."""
    segments = texts.select(*_DOC_KEY, lit(0).alias("start"), "data")
    max_choices = length - length // 6
    for choices in sorted({max_choices, math.isqrt(max_choices), 1}, reverse=True):
        runs = segments.sortWithinPartitions(*_POSITION_KEY).mapInArrow(
            partial(_split_into_runs, length, choices),
            f"{KEY_COLUMNS}, digest long, {_WINDOW_SCHEMA}, piece int",
        )
        runs = materialize(filter_duplicate_keys(runs), "runs")
        first_run = F.min(struct(*_POSITION_KEY, "windows", "piece")).alias("first")
        distinct_runs = runs.groupBy("key", "digest").agg(
            first_run, count("*").alias("copies")
        )
        distinct_runs = materialize(distinct_runs, "variants")

        duplicates = salted_join(
            runs, distinct_runs.where("copies > 1"), ["key", "digest"]
        )
        is_first = struct(*_POSITION_KEY, "windows", "piece") == col("first")
        yield (duplicates.where(~is_first) if keep_first else duplicates).select(
            *_POSITION_KEY, "windows"
        )

        buckets = materialize(
            distinct_runs.groupBy("key").count().where("count > 1"), "buckets"
        )
        if buckets.isEmpty():
            return
        is_oversized = (col("count") > max_bucket_runs) & lit(choices > 1)
        candidates = lookup_join(distinct_runs, buckets, "key").withColumn(
            "crowded", is_oversized
        )
        candidates = _with_run_bytes(
            candidates.select("key", "crowded", "first.*"), segments, length
        )
        by_key = (
            candidates.where("NOT crowded")
            .repartition("key")
            .sortWithinPartitions("key", *_POSITION_KEY)
        )
        yield by_key.mapInArrow(
            partial(_match_partition, length, keep_first), _WINDOW_SCHEMA
        )

        segments = candidates.where("crowded").select(*_POSITION_KEY, "data")
        if segments.isEmpty():
            return


def _with_run_bytes(runs: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Add a `data` column with each run's bytes, sliced from its source segment."""
    run_struct = struct("key", "crowded", "start", "windows")
    segment_runs = runs.groupBy(*_DOC_KEY, "piece").agg(
        collect_list(run_struct).alias("requests")
    )
    joined = lookup_join(
        segments.withColumnRenamed("start", "piece"),
        materialize(segment_runs, "requests"),
        [*_DOC_KEY, "piece"],
    )

    def attach_bytes(data: Column, run: Column) -> Column:
        start = run["start"] - col("piece") + 1
        return run.withField(
            "data", substring(data, start, run["windows"] + (length - 1))
        )

    runs_with_bytes = let(
        col("data"),
        lambda data: transform("requests", lambda run: attach_bytes(data, run)),
    )
    return materialize(joined.select(*_DOC_KEY, inline(runs_with_bytes)), "run-bytes")


def _split_into_runs(
    length: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments into runs, in batches of about `BATCH_RUNS` regardless of run density."""
    buffer, num_rows = [], 0
    for segments in batches:
        for runs in _iter_run_batches(segments, length, choices):
            buffer.append(runs)
            num_rows += len(runs)
            if num_rows >= BATCH_RUNS:
                yield _concat_and_salt(buffer)
                buffer, num_rows = [], 0
    if buffer:
        yield _concat_and_salt(buffer)


def _concat_and_salt(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    runs = pa.concat_batches(batches)
    value_columns = {name: runs[name] for name in runs.schema.names if name != "key"}
    return pa.record_batch(build_key_columns(runs["key"].to_numpy()) | value_columns)


def _iter_run_batches(
    batch: pa.RecordBatch, length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    segments = RaggedArray.of_bytes(batch["data"])
    # Split long segments into chunks that overlap by `length - 1` bytes, so no window is missed.
    chunk_counts = np.maximum(segments.counts - length + LOT_BYTES, 0) // LOT_BYTES
    segment_idx = np.repeat(np.arange(len(batch)), chunk_counts)
    offsets = LOT_BYTES * concat_ranges(0, chunk_counts)
    sizes = np.minimum(segments.counts[segment_idx] - offsets, LOT_BYTES + length - 1)
    chunk_starts = segments.offsets[segment_idx] + offsets
    for batch_slice in iter_batch_slices(sizes, LOT_BYTES):
        data = np.concatenate(
            [
                segments.values[pos:][:n]
                for pos, n in zip(chunk_starts[batch_slice], sizes[batch_slice])
            ]
        )
        chunks = RaggedArray(data, sizes[batch_slice])
        keys, chunk_idx, starts, window_counts = find_minimizer_runs(
            chunks, length, choices
        )
        positions = batch.select(_POSITION_KEY).take(
            segment_idx[batch_slice][chunk_idx]
        )
        yield pa.record_batch(
            {
                "key": keys,
                "digest": _compute_digests(
                    data, chunks.offsets[chunk_idx] + starts, window_counts + length - 1
                ),
                "doc": positions["doc"],
                "version": positions["version"],
                "start": (
                    positions["start"].to_numpy()
                    + offsets[batch_slice][chunk_idx]
                    + starts
                ).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "piece": positions["start"],
            }
        )


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    digests = (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds)
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _match_partition(
    length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for runs in _rebatch_by_key(batches):
        window_counts = runs["windows"].to_numpy()
        bounds = np.append(
            np.flatnonzero(is_run_start(runs["key"].to_numpy())), len(runs)
        )
        matches = [
            _match_buckets(
                runs[bounds[batch_slice.start] : bounds[batch_slice.stop]],
                length,
                keep_first,
            )
            for batch_slice in iter_batch_slices(
                np.add.reduceat(window_counts, bounds[:-1]), BATCH_SUFFIXES
            )
        ]
        yield pa.concat_batches(matches)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted runs so no key spans batches, and deduplicate runs from duplicate rows."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        runs = pa.concat_batches([*carryover, batch])
        change_masks = [
            is_run_start(runs[name].to_numpy()) for name in ("key", *_POSITION_KEY)
        ]
        runs = runs.filter(np.logical_or.reduce(change_masks))
        last_key_start = np.flatnonzero(is_run_start(runs["key"].to_numpy()))[-1]
        carryover = [runs[last_key_start:]]
        if last_key_start:
            yield runs[:last_key_start]
    yield from carryover


def _match_buckets(
    runs: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    data = RaggedArray.of_bytes(runs["data"])
    window_counts = runs["windows"].to_numpy()
    lpf, sources = longest_previous_factors(
        data.values, concat_ranges(data.offsets[:-1], window_counts), length
    )
    is_duplicate = lpf >= length
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True
    run_idx = np.repeat(np.arange(len(runs)), window_counts)
    offsets = concat_ranges(0, window_counts)
    range_starts = np.flatnonzero(is_run_start(is_duplicate) | (offsets == 0))
    sizes = np.diff(range_starts, append=len(is_duplicate))[is_duplicate[range_starts]]
    range_starts = range_starts[is_duplicate[range_starts]]
    positions = runs.select(_POSITION_KEY).take(run_idx[range_starts])
    starts = positions["start"].to_numpy() + offsets[range_starts]
    columns = [
        positions["doc"],
        positions["version"],
        starts.astype(np.int32),
        sizes.astype(np.int32),
    ]
    return pa.record_batch(columns, [*_POSITION_KEY, "windows"])


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        last_idx = size(starts) - 1
        merged_ends = F.filter(
            max_ends, lambda end, i: (i == last_idx) | (get(starts, i + 1) > end)
        )
        return zip_with(merged_starts, merged_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: merge(starts, ends)),
        )

    return let(spans, merge_sorted)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed, or null if `spans` is null."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(data))

    def extract_gaps(content: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )

    # These casts only reinterpret the bytes, so partial UTF-8 sequences at span edges are preserved.
    return array_join(let(data, extract_gaps).cast("array<string>"), "").cast("binary")
