"""Global row numbering, chunking and pagination without a single-partition window over the full dataset."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, row_number, struct

from fleetledger.sources.scratch import checkpoint_with_metrics, checkpoint

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
# Pages that end within this many rows use a top-k query, where each task keeps at most that many rows.
TOP_ROWS = 20_000
_SAMPLED_KEYS = 100_000


def validate_workers(workers: int) -> None:
    """Raise ``ValueError`` unless there is at least one worker."""
    if workers < 1:
        raise ValueError(f"the worker count must be at least 1, not {workers}")


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a consecutive, zero-based ``row_pos``, sorted by it both across and within partitions."""

    rows: DataFrame
    row_count: int

    def chunks(self, workers: int) -> DataFrame:
        """Add ``chunk_id``: consecutive chunks of ``row_count // workers`` rows, the last one taking the remainder."""
        validate_workers(workers)
        chunk_size = self.row_count // workers
        last_chunk_id = workers - 1
        chunk_id_sql = (
            f"least(row_pos DIV {chunk_size}, {last_chunk_id})"
            if chunk_size
            else str(last_chunk_id)
        )
        return self.rows.withColumn("chunk_id", expr(f"CAST({chunk_id_sql} AS INT)"))


def number_rows(rows: DataFrame, order_cols: Sequence[str]) -> NumberedRows:
    """Assign global row numbers in ascending order of ``order_cols``.

    After a distributed sort, rows are numbered within each range partition and offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the sorted rows are checkpointed first. Only one count per partition
    is collected to the driver.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_cols).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1} AS _place",
        )
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                row_counts.get(index, 0)
                for index in range(max(row_counts, default=0) + 1)
            ),
            initial=0,
        )
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return NumberedRows(
        sorted_df.selectExpr(
            *rows.columns, f"get(array({offsets_sql}), _range) + _place AS row_pos"
        ),
        offsets[-1],
    )


def get_page(
    rows: DataFrame, order_cols: Sequence[str], start: int, length: int
) -> DataFrame:
    """Return ``length`` rows from offset ``start``, with their ``row_pos``, without sorting the full dataset.

    For deep pages, two sampled keys bound the page and only the rows between them are sorted. An exact count gives the
    number of preceding rows. If the sampled bounds do not cover the page, the range is widened.
    """
    if start < 0 or length < 0:
        raise ValueError(
            f"start and length cannot be negative, got {start} and {length}"
        )
    stop = start + length
    if stop <= TOP_ROWS:
        row_pos = row_number().over(Window.orderBy(*order_cols)).cast("BIGINT") - 1
        return (
            rows.orderBy(*order_cols)
            .limit(stop)
            .withColumn("row_pos", row_pos)
            .filter(f"row_pos >= {start}")
        )

    sort_key = struct(*order_cols)
    total_rows = max(1, rows.count())
    sample_df = rows.select(sort_key.alias("key")).sample(
        min(1.0, _SAMPLED_KEYS / total_rows), seed=0
    )
    sample_df, metrics = checkpoint_with_metrics(sample_df, size="count(1)")

    def estimate_bound(position: int, rank_offset: float) -> Column:
        rank = int(position / total_rows * metrics["size"] + rank_offset)
        return (
            sample_df.orderBy("key").offset(rank).limit(1).scalar()
            if 0 <= rank < metrics["size"]
            else sort_key
        )

    margin = 1 + 2 * math.sqrt(metrics["size"])
    while True:
        is_before = sort_key < estimate_bound(start, -margin)
        is_after = sort_key > estimate_bound(stop, margin)
        flags_df = rows.select(is_before.alias("before"), is_after.alias("after"))
        before_count, after_count = flags_df.agg(
            count_if("before"), count_if("after")
        ).first()
        if before_count <= start and (
            not after_count or total_rows - after_count >= stop
        ):
            numbered_df = number_rows(
                rows.filter(~is_before & ~is_after), order_cols
            ).rows
            shifted_df = numbered_df.withColumn(
                "row_pos", col("row_pos") + before_count
            )
            return shifted_df.filter(f"row_pos >= {start} AND row_pos < {stop}")
        margin *= 2
