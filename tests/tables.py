"""Helpers for writing small input tables in tests."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetledger.schemas import TABLES

# The day before daylight saving time starts in New York.
START = datetime(2024, 3, 9)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(hours: float = 0, minutes: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, minutes=minutes, microseconds=microseconds)


def document(word: object) -> str:
    """Build a deployment JSON document with ``word`` as its health status."""
    return json.dumps({"status": {"health": {"status": word}}})


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, TABLES[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables omitted from ``rows`` are written empty."""
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, rows.pop(table, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
