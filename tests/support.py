"""Helpers for building small test tables and comparing results."""

import base64
import json
import math
import os
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from farelane.schemas import INPUT_SCHEMAS
from farelane.sql_statements import with_shared_relations

MONDAY = datetime(2019, 2, 4, tzinfo=timezone.utc)


def at(**offset):
    """Return the timestamp at the given offset from Monday, 4 February 2019, 00:00 UTC."""
    return MONDAY + timedelta(**offset)


def ride(**overrides):
    defaults = {
        "ride_id": "ride",
        "event_time": at(hours=12),
        "source": "Orvane Terminal",
        "destination": "Quay",
        "cab_type": "Zevrin",
        "name": "Zev Go",
        "distance": 2.0,
        "surge_multiplier": 1.0,
        "temperature": 40.0,
        "precip_intensity": 0.0,
        "alert_trigger": None,
        "stored_at": at(hours=12, seconds=2),
    }
    return defaults | overrides


def body_of(payload):
    """Encode a dict, string or bytes payload as a base64 message body."""
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def make_message(message_id, minute=0, **payload):
    return {
        "message_id": message_id,
        "publish_time": at(minutes=minute),
        "body": body_of(payload),
    }


def _arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[name]))


def write_table(data_dir, name, rows):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")


def append_file(data_dir, name, rows):
    """Append a Parquet part file to a table directory to simulate a streaming source."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    # Write to a hidden file first so a running stream never reads a partial file.
    temp_path = table_dir / f".part-{part_index:05d}.parquet"
    pq.write_table(_arrow_table(name, rows), temp_path)
    # Streams order files by mtime, which is too coarse for rapid writes, so set it explicitly.
    os.utime(temp_path, (1_700_000_000 + part_index, 1_700_000_000 + part_index))
    temp_path.rename(table_dir / temp_path.name.lstrip("."))


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def copy_tables(source_dir, target_dir, *names):
    for name in names:
        write_table(target_dir, name, read_table(source_dir, name))


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def collect_rows(df):
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, statement, **dataframes):
    """Run SQL in DuckDB against the tables in `data_dir` and the given Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table().to_pylist()


def query_with_shared_relations(data_dir, statement, **dataframes):
    """Run `query_duckdb` on SQL that references shared relations such as `priced_rides`."""
    return query_duckdb(data_dir, with_shared_relations(statement), **dataframes)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = expected if isinstance(expected, list) else collect_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float):
                value = pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
            assert (
                actual_row[name] == value
            ), f"{name} differs: {actual_row} against {expected_row}"


def _sort_key(row):
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
        if not isinstance(value, float)
    ]
    float_values = [
        value if isinstance(value, float) else math.inf for value in row.values()
    ]
    return repr(exact_values), [float(f"{value:.7g}") for value in float_values]
