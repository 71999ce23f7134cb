"""Key-based deduplication and lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr
from pyspark.sql.types import StringType

from fleetledger.sources.scratch import checkpoint_with_metrics, checkpoint, materialize

# Keys are broadcast as 8-byte hashes, so this caps the broadcast size regardless of key width.
MAX_BROADCAST_KEYS = 2_000_000

# Cap the Bloom filter at 2 ** 21 words to bound its broadcast. The false positive rate is about 3% at 16 million keys.
_FILTER_WORD_BITS = 21

_KEY_HASH = "_key_hash"


def _with_key_hash(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn(_KEY_HASH, expr(f"xxhash64({seed}, {', '.join(keys)})"))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key, keeping all columns.

    Partial aggregation runs before the shuffle, so each task shuffles one row per key, even for hot keys.
    """
    schema, group_cols = df.schema, list(keys)
    if isinstance(schema[keys[0]].dataType, StringType):
        # The aggregate sorts by key. A leading hash lets it compare numbers instead of strings with common prefixes.
        df = _with_key_hash(df, keys, seed=0)
        group_cols = [_KEY_HASH, *keys]
    value_cols_sql = ", ".join(name for name in schema.names if name not in keys)
    latest_df = df.groupBy(*group_cols).agg(
        expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_cols)})) AS _winner"
        )
    )
    return latest_df.selectExpr(
        *(
            name if name in keys else f"_winner.{name} AS {name}"
            for name in schema.names
        )
    )


def lookup_latest_in_log(
    keys_df: DataFrame, log_df: DataFrame, order_cols: Sequence[str], cutoff: Column
) -> DataFrame:
    """Left-join the distinct keys in ``keys_df`` to their latest log records, with nulls for keys that have none.

    A long log repeats every key in every file, so aggregating all of it would shuffle nearly every row. Most keys are
    resolved from recent rows, where the first of ``order_cols`` (which must be non-null) is at least ``cutoff``. Older
    rows are filtered to the unresolved keys, unless there are too many to broadcast. The result is checkpointed.
    """
    keys, time_col = keys_df.columns, order_cols[0]
    recent_df = get_latest_records(
        log_df.filter(col(time_col) >= cutoff), keys, order_cols
    )
    joined_df, metrics = checkpoint_with_metrics(
        lookup_join(keys_df, recent_df, keys, "left"),
        unsettled=f"count_if({time_col} IS NULL)",
    )
    if not metrics["unsettled"]:
        return joined_df
    unresolved_df = joined_df.filter(f"{time_col} IS NULL").select(*keys)
    older_df = log_df.filter(col(time_col) < cutoff)
    if metrics["unsettled"] <= MAX_BROADCAST_KEYS:
        hashes_df = broadcast(
            _with_key_hash(unresolved_df, keys, seed=2).select(_KEY_HASH)
        )
        older_df = (
            _with_key_hash(older_df, keys, seed=2)
            .join(hashes_df, _KEY_HASH, "left_semi")
            .drop(_KEY_HASH)
        )
    fallback_df = checkpoint(
        lookup_join(
            unresolved_df, get_latest_records(older_df, keys, order_cols), keys, "left"
        )
    )
    return joined_df.filter(f"{time_col} IS NOT NULL").unionByName(fallback_df)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits the skewed partitions of
    ``df``. It skips the split when an aggregate before or after the join shares the join's partitioning. Adding
    a hash of the keys to the join condition gives the join its own partitioning, so the split is always allowed.
    A full outer join supports neither optimisation, so it runs as a left join plus the unmatched lookup rows.
    """
    if how == "full":
        unmatched_df = lookup_join(
            lookup_df, df.select(*keys).distinct(), keys, "left_anti"
        )
        return lookup_join(df, lookup_df, keys, "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )
    joined_df = _with_key_hash(df, keys, seed=1).join(
        _with_key_hash(lookup_df, keys, seed=1), [_KEY_HASH, *keys], how
    )
    return joined_df.drop(_KEY_HASH)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``keys_df``.

    The keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the key count.
    """
    word_index = expr(f"shiftrightunsigned({_KEY_HASH}, {64 - _FILTER_WORD_BITS})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright({_KEY_HASH}, {6 * n}) & 63 AS INT))"
            for n in range(4)
        )
    )
    bloom_df = (
        _with_key_hash(keys_df, keys, seed=3)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    hashed_df = _with_key_hash(df, keys, seed=3)
    return tuple(
        hashed_df.join(broadcast(bloom_df), might_match, how).drop(_KEY_HASH)
        for how in ("left_semi", "left_anti")
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` against a materialised table that matches few rows.

    ``df`` is scanned twice, but only its candidate matches are shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys)
    return lookup_join(candidates_df, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove duplicate rows, shuffling only keys and likely duplicates. Rows with equal keys must be identical."""
    duplicate_keys_df = materialize(
        df.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys_df, keys)
    return unique_df.unionByName(candidates_df.distinct())
