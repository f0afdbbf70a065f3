"""Utilities for running this package on Python workers with bounded memory."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import farelane
from farelane.llm.ragged import RaggedArray, counts_to_offsets
from farelane.session import get_application_dir, configure_session
from farelane.sources.files import Files

# Spark limits batches by row count, which is a poor proxy for the size of documents.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}

_ARCHIVE_NAME = "farelane-workers.zip"

# Match a space after at least four word bytes, excluding 0x81 (ends SentencePiece's space marker).
_WORD_END = re.compile(rb"(?<=[^ \x81]{4}) ")


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and distribute the package to Python workers."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    if not any(file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles):
        files = Files(spark)
        archive_path = f"{get_application_dir(spark)}/{_ARCHIVE_NAME}"
        files.write_bytes(archive_path, _build_package_archive())
        spark.sparkContext.addPyFile(files.qualified(archive_path))
    return configure_session(spark)


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(farelane.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most `max_size`; an oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def convert_in_batches(
    texts: pa.Array,
    convert: Callable[[pa.Array], RaggedArray],
    limit: int,
    cut_long: bool = True,
) -> RaggedArray:
    """Apply `convert` to batches of about `limit` bytes of text.

    With `cut_long`, longer texts are split at word boundaries and the results for their chunks are
    concatenated. This is suitable for conversions that process each word independently.
    """
    sizes = pc.binary_length(texts).to_numpy()
    values = []
    counts = np.zeros(len(texts), np.int64)
    for rows in iter_batch_slices(sizes, limit):
        batch = texts[rows]
        for chunk in (
            _split_long_text(batch, limit)
            if cut_long and sizes[rows.start] > limit
            else [batch]
        ):
            converted = convert(chunk)
            values.append(converted.values)
            counts[rows] += converted.counts
    return RaggedArray(np.concatenate(values), counts) if values else convert(texts)


def _split_long_text(long_text: pa.Array, limit: int) -> Iterator[pa.Array]:
    data = long_text[0].as_buffer().to_pybytes()
    start = 0
    while start < len(data):
        boundary = _WORD_END.search(data, start + limit)
        end = boundary.start() if boundary else len(data)
        yield pa.array([data[start:end]], pa.string())
        start = end
