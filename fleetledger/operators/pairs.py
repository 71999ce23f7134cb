"""Many-to-many joins with high fan-out, distributed evenly across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.scratch import checkpoint_with_metrics, checkpoint

ROWS_PER_TILE_SETTING = "spark.fleetledger.rowsPerTile"
DEFAULT_ROWS_PER_TILE = 1_000


def tile_join_inputs(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys and return both inputs with the join keys that produce each matching pair exactly once.

    Each hot key is split into a grid of tiles: a left row is replicated across one grid row, and a right row across one
    grid column. Spark's skew handling is based on input size and would miss a key whose few megabytes produce billions
    of pairs. Both inputs are scanned twice, so they should be cheap to read.
    """
    spark = left_df.sparkSession
    rows_per_tile = int(
        spark.conf.get(ROWS_PER_TILE_SETTING, str(DEFAULT_ROWS_PER_TILE))
    )
    tagged_keys_df = left_df.selectExpr(*keys, "true AS _is_left").unionByName(
        right_df.selectExpr(*keys, "false AS _is_left")
    )
    grids_df = tagged_keys_df.groupBy(*keys).agg(
        expr(f"ceil(count_if(_is_left) / {rows_per_tile}) AS _rows"),
        expr(f"ceil(count_if(NOT _is_left) / {rows_per_tile}) AS _columns"),
    )
    grids_df, metrics = checkpoint_with_metrics(
        grids_df.filter("_rows * _columns > 1"), crowded_keys="count(1)"
    )
    if not metrics["crowded_keys"]:
        return left_df, right_df, list(keys)

    tile_keys = [*keys, "_row", "_column"]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        tiled_df = lookup_join(df, grids_df, keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), nvl({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0L, nvl({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return tiled_df.repartition(num_partitions, *tile_keys)

    return (
        assign_tiles(left_df, "_row", "_column"),
        assign_tiles(right_df, "_column", "_row"),
        tile_keys,
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner equi-join that distributes each hot key across multiple tasks."""
    left_df, right_df, tile_keys = tile_join_inputs(left_df, right_df, keys)
    return left_df.join(right_df, tile_keys).drop(*tile_keys[len(keys) :])


def expand_to_member_pairs(links_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand links between equivalence classes into pairs of their members.

    ``members_df`` has ``class_id`` and ``member``. ``links_df`` has ``class_a`` and ``class_b``, with one row per
    unordered pair, and may link a class to itself. The result has ``member_a`` < ``member_b`` and the remaining
    columns of ``links_df``.
    """
    extra_cols = [
        name for name in links_df.columns if name not in ("class_a", "class_b")
    ]
    left_df = lookup_join(
        members_df.selectExpr("class_id AS class_a", "member AS _one"),
        links_df,
        ["class_a"],
    )
    right_df = members_df.selectExpr("class_id AS class_b", "member AS _other")
    return (
        tiled_join(checkpoint(left_df), right_df, ["class_b"])
        .filter("class_a <> class_b OR _one < _other")
        .selectExpr(
            "least(_one, _other) AS member_a",
            "greatest(_one, _other) AS member_b",
            *extra_cols,
        )
    )
