"""Split the rows of skewed keys into contiguous slices.

A window sends all rows of a key to one task. That is the cheapest plan when every key is small, but it does not scale
once a key holds a large share of the table. ``Slicing`` detects which case applies. The operators in ``sequences``
then process each slice independently and combine a skewed key's slices using a few rows at the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from fleetledger.sources.scratch import checkpoint_with_metrics, checkpoint, materialize

SLICE_COLUMN = "_slice"

ROWS_PER_SLICE_SETTING = "spark.fleetledger.rowsPerSlice"
# If the setting is absent, slice size defaults to a third of the average rows per shuffle partition, with this minimum.
MIN_ROWS_PER_SLICE = 20_000
# Cap the slice count to bound the broadcast of split points. This takes precedence over the configured slice size.
MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 20


def _sort_key_struct(order_by: Sequence[str]) -> str:
    fields = ", ".join(
        f"'field{index}', {column}" for index, column in enumerate(order_by)
    )
    return f"named_struct({fields})"


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    rows_per_partition = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_rows = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, None)
        or max(MIN_ROWS_PER_SLICE, rows_per_partition // 3)
    )
    return max(target_rows, math.ceil(total_rows / MAX_SLICES))


@dataclass(frozen=True)
class Slicing:
    """Split points for the ordered rows of each skewed key; there are none if no key is skewed.

    Split points only affect load balancing, never the results.
    """

    keys: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @property
    def crowded(self) -> bool:
        """Whether any key is skewed enough to be split into slices."""
        return self.cuts is not None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Slicing:
        """Count rows per key and choose split points for the skewed keys.

        ``df`` should be cheap to rescan, such as a stored table, and have no null keys. The result can be reused for
        any DataFrame that holds a subset or a small multiple of these rows.
        """
        key_counts_df = df.groupBy(*keys).count()
        key_counts_df, metrics = checkpoint_with_metrics(
            key_counts_df, total="nvl(sum(count), 0)", largest="nvl(max(count), 0)"
        )
        rows_per_slice = _rows_per_slice(df.sparkSession, metrics["total"])
        if metrics["largest"] <= rows_per_slice:
            return cls(keys)

        skewed_keys_df = broadcast(key_counts_df.filter(f"count > {rows_per_slice}"))
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.sample(stride / rows_per_slice, seed=0).join(
            skewed_keys_df, list(keys), "left_semi"
        )
        splits_expr = f"filter(sort_array(collect_list({_sort_key_struct(order_by)})), (_point, _n) -> (_n + 1) % {stride} = 0)"
        splits_df = sample_df.groupBy(*keys).agg(expr(f"{splits_expr} AS _cuts"))
        splits_df, metrics = checkpoint_with_metrics(
            splits_df, most="nvl(max(size(_cuts)), 0)"
        )
        return cls(keys, splits_df, metrics["most"])

    def refit(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, Slicing]:
        """If there is skew, checkpoint derived rows with the same keys and recompute split points for a new ordering."""
        if not self.crowded:
            return df, self
        df = checkpoint(df)
        return df, Slicing.measure(df, self.keys, order_by)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize derived rows if there is skew, since the next operator will then read them more than once."""
        return materialize(df) if self.crowded else df

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key unless there is skew, so that all later per-key steps share one shuffle."""
        return df if self.crowded else df.repartition(*self.keys)

    def crowded_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of skewed keys. Spark pushes this filter down to the scan."""
        return df.join(
            broadcast(self.cuts.select(*self.keys)), list(self.keys), "left_semi"
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of keys that are not split."""
        return df.join(
            broadcast(self.cuts.select(*self.keys)), list(self.keys), "left_anti"
        )

    def assign(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``SLICE_COLUMN``, which is non-decreasing in ``order_by`` order and null for keys that are not split."""
        df = df.join(broadcast(self.cuts), list(self.keys), "left")
        df = df.withColumn(SLICE_COLUMN, expr("IF(_cuts IS NULL, NULL, 0)"))
        # Binary search for the number of split points at or before the row, unrolled to stay within Spark codegen.
        for power in reversed(range(self.most_cuts.bit_length())):
            at_or_after_split = f"get(_cuts, {SLICE_COLUMN} + {2**power - 1}) <= {_sort_key_struct(order_by)}"
            df = df.withColumn(
                SLICE_COLUMN,
                expr(f"{SLICE_COLUMN} + IF({at_or_after_split}, {2**power}, 0)"),
            )
        return df.drop("_cuts")
