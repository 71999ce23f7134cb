"""Apply a user-supplied table-to-table function to chunks of rows in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetledger.operators.positions import NumberedRows

DEFAULT_WORKERS = 3

# Takes a ``pyarrow.RecordBatchReader`` and the shared keyword arguments; returns a table or yields record batches.
ChunkFunction = Callable[..., pa.Table | Iterable[pa.RecordBatch]]


def map_chunks(
    numbered_rows: NumberedRows,
    func: ChunkFunction,
    schema: str | StructType,
    workers: int = DEFAULT_WORKERS,
    **kwargs: Any,
) -> DataFrame:
    """Split the rows into ``workers`` contiguous, sorted chunks, call ``func`` once on each and union the results."""
    chunks_df = (
        numbered_rows.chunks(workers)
        .repartitionById(workers, "chunk_id")
        .sortWithinPartitions("row_pos")
    )
    return map_partitions(chunks_df, func, schema, **kwargs)


def map_partitions(
    rows: DataFrame, func: ChunkFunction, schema: str | StructType, **kwargs: Any
) -> DataFrame:
    """Call ``func(reader, **kwargs)`` once per non-empty partition, regardless of its size.

    The function can stream batches from the reader in bounded memory, or load them as one table with ``read_all()``.
    The partition count caps the number of concurrent calls, which protects remote systems from overload.
    Spark may retry a call after a failure.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            result = func(
                pa.RecordBatchReader.from_batches(
                    first_batch.schema, chain([first_batch], batches)
                ),
                **kwargs,
            )
            yield from result.to_batches() if isinstance(result, pa.Table) else result

    return rows.mapInArrow(process_partition, schema)
