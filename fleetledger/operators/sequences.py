"""Skew-aware window operators: lag/lead, running aggregates and runs of equal values over each key's ordered rows.

Each operator uses a plain window when no key is skewed. ``keys`` must include the slicing keys, and ``order_by`` must
uniquely order the rows within a key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from fleetledger.operators.keyed import lookup_join
from fleetledger.operators.slicing import SLICE_COLUMN, Slicing
from fleetledger.sources.scratch import checkpoint

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


def _aliased_window_exprs(expressions: Mapping[str, str], window: str) -> list[str]:
    return [f"{sql} {window} AS {name}" for name, sql in expressions.items()]


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slicing: Slicing,
    **offsets: tuple[str, int],
) -> DataFrame:
    """Add lag/lead columns: ``previous=("health", -1)`` adds the preceding row's health as ``previous``."""
    key_window = _over_clause(keys, order_by)
    if not slicing.crowded:
        lead_exprs = {
            name: f"lead({column}, {offset})"
            for name, (column, offset) in offsets.items()
        }
        return rows.selectExpr("*", *_aliased_window_exprs(lead_exprs, key_window))

    # Wrap values in structs to distinguish a null value from an offset row that falls in another slice.
    lead_exprs = {
        name: f"lead(named_struct('value', {column}), {offset})"
        for name, (column, offset) in offsets.items()
    }
    slice_window = _over_clause([*keys, SLICE_COLUMN], order_by)
    max_offset = max(abs(offset) for _, offset in offsets.values())
    near_boundary = f"{SLICE_COLUMN} IS NOT NULL AND (lag(1, {max_offset}) {slice_window} IS NULL OR lead(1, {max_offset}) {slice_window} IS NULL)"

    def apply_slice_window(df: DataFrame) -> DataFrame:
        return slicing.assign(df, order_by).selectExpr(
            "*",
            f"{near_boundary} AS _near_edge",
            *_aliased_window_exprs(lead_exprs, slice_window),
        )

    cross_slice_cols = {
        name: expr(f"coalesce({name}, {sql} {key_window})")
        for name, sql in lead_exprs.items()
    }
    boundary_df = (
        apply_slice_window(slicing.crowded_rows(rows))
        .filter("_near_edge")
        .withColumns(cross_slice_cols)
    )
    combined_df = (
        apply_slice_window(rows).filter("NOT _near_edge").unionByName(boundary_df)
    )
    return combined_df.selectExpr(
        *rows.columns, *(f"{name}.value AS {name}" for name in offsets)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slicing: Slicing,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums and maxima per key, each given as a mapping of output column name to SQL expression.

    Summed expressions must never be null. Maxima ignore nulls, so they can also forward-fill a value.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: f"sum({sql})" for name, sql in sums.items()}
    aggregates |= {name: f"max({sql})" for name, sql in maxima.items()}
    if not slicing.crowded:
        return rows.selectExpr(
            "*",
            *_aliased_window_exprs(
                aggregates, _over_clause(keys, order_by, _CUMULATIVE_FRAME)
            ),
        )

    slice_keys = [*keys, SLICE_COLUMN]
    preceding_window = _over_clause(keys, [SLICE_COLUMN], _PRECEDING_FRAME)
    carryover_df = (
        slicing.assign(slicing.crowded_rows(rows), order_by)
        .groupBy(*slice_keys)
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .selectExpr(
            *slice_keys,
            *(f"sum({name}) {preceding_window} AS _carried_{name}" for name in sums),
            *(f"max({name}) {preceding_window} AS _carried_{name}" for name in maxima),
        )
    )
    partial_df = slicing.assign(rows, order_by).selectExpr(
        "*",
        *_aliased_window_exprs(
            aggregates, _over_clause(slice_keys, order_by, _CUMULATIVE_FRAME)
        ),
    )
    return partial_df.join(carryover_df, slice_keys, "left").selectExpr(
        *rows.columns,
        *(f"{name} + nvl(_carried_{name}, 0) AS {name}" for name in sums),
        *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima),
    )


def with_group_total(
    rows: DataFrame,
    keys: Sequence[str],
    slicing: Slicing,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the per-key sum of ``value_expr`` to every row."""
    if slicing.crowded:
        return lookup_join(
            rows,
            rows.groupBy(*keys).agg(expr(f"sum({value_expr}) AS {output_col}")),
            keys,
        )
    return rows.selectExpr(
        "*", f"sum({value_expr}) OVER (PARTITION BY {', '.join(keys)}) AS {output_col}"
    )


def as_runs(rows: DataFrame, time_col: str) -> DataFrame:
    """Convert rows to runs of ``length`` 1, replacing ``time_col`` with ``first_at``, ``last_at`` and ``first_times``."""
    return rows.selectExpr(
        f"* EXCEPT ({time_col})",
        f"{time_col} AS first_at",
        f"{time_col} AS last_at",
        "1L AS length",
        f"array({time_col}) AS first_times",
    )


def premerge_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slicing: Slicing,
    opening: int = 1,
) -> DataFrame:
    """Merge runs within each slice to reduce the input to ``merge_runs``. Runs that span slices remain split."""
    if slicing.crowded:
        runs_df = slicing.assign(runs_df, ["first_at"])
        keys = [*keys, SLICE_COLUMN]
    return _merge_runs_within_partition(runs_df, keys, value_col, opening).drop(
        SLICE_COLUMN, "previous", "next_at"
    )


def merge_runs(
    runs_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slicing: Slicing,
    opening: int = 1,
) -> DataFrame:
    """Merge adjacent runs with equal ``value_col`` into maximal runs. ``value_col`` must never be null.

    Each output row has the keys, the value, ``first_at``, ``last_at``, ``length`` (row count), ``previous`` (the
    previous run's value), ``next_at`` (the next run's start) and ``first_times`` (times of the first ``opening`` rows).
    """
    if not slicing.crowded:
        return _merge_runs_within_partition(runs_df, keys, value_col, opening)

    partial_df = checkpoint(
        _merge_runs_within_partition(
            slicing.assign(runs_df, ["first_at"]),
            [*keys, SLICE_COLUMN],
            value_col,
            opening,
        )
    )
    at_boundary = (
        f"{SLICE_COLUMN} IS NOT NULL AND (previous IS NULL OR next_at IS NULL)"
    )
    key_window = _over_clause(keys, ["first_at"])
    boundary_df = (
        partial_df.filter(at_boundary)
        .withColumn(
            "previous", expr(f"coalesce(previous, lag({value_col}) {key_window})")
        )
        .withColumn("next_at", expr(f"coalesce(next_at, lead(first_at) {key_window})"))
        .withColumn(
            "_run",
            expr(
                f"count_if(NOT previous <=> {value_col}) {_over_clause(keys, ['first_at'], _CUMULATIVE_FRAME)}"
            ),
        )
        .groupBy(*keys, "_run", value_col)
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(length) AS length"),
            expr("min_by(previous, first_at) AS previous"),
            expr("max_by(next_at, first_at) AS next_at"),
            expr(
                f"slice(sort_array(flatten(collect_list(first_times))), 1, {opening}) AS first_times"
            ),
        )
    )
    return (
        partial_df.filter(f"NOT ({at_boundary})")
        .drop(SLICE_COLUMN)
        .unionByName(boundary_df.drop("_run"))
    )


def _merge_runs_within_partition(
    runs_df: DataFrame, keys: Sequence[str], value_col: str, opening: int
) -> DataFrame:
    """Filter to run starts and each key's last row, then derive each run's end from the next remaining row."""
    window = _over_clause(keys, ["first_at"])
    lookahead_exprs = [
        "first_times",
        *(
            f"lead(first_times, {offset}, array()) {window}"
            for offset in range(1, opening)
        ),
    ]
    flagged_df = runs_df.selectExpr(
        "*",
        f"lag({value_col}) {window} AS previous",
        f"lag(last_at) {window} AS _last_before",
        f"lead(first_at) {window} IS NULL AS _is_last",
        f"sum(length) {_over_clause(keys, ['first_at'], _CUMULATIVE_FRAME)} AS _through",
        f"concat({', '.join(lookahead_exprs)}) AS _upcoming",
    ).selectExpr("*", f"NOT previous <=> {value_col} AS _starts")
    end_expr = """IF(_starts,
        named_struct('through', _through - length, 'last_at', _last_before, 'next_at', first_at),
        named_struct('through', _through, 'last_at', last_at, 'next_at', NULL))"""
    length_expr = "length + nvl(_end.through - _through, 0)"
    return (
        flagged_df.filter("_starts OR _is_last")
        .selectExpr("*", f"lead({end_expr}) {window} AS _end")
        .filter("_starts")
        .selectExpr(
            *keys,
            value_col,
            "first_at",
            "nvl(_end.last_at, last_at) AS last_at",
            f"{length_expr} AS length",
            "previous",
            "_end.next_at AS next_at",
            f"slice(_upcoming, 1, CAST(least({length_expr}, {opening}) AS INT)) AS first_times",
        )
    )


def with_rolling_count(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: str,
    slicing: Slicing,
    output_col: str,
) -> DataFrame:
    """Add a per-key row count over the trailing ``duration`` (a SQL interval) ending at each row.

    The window includes the current row and excludes a row exactly ``duration`` earlier. Each row emits +1 at its
    timestamp and -1 after ``duration``, so a running sum gives the count in linear time regardless of window size.
    """
    deltas_expr = f"inline(array(struct({time_col} AS _at, 1 AS _change), struct({time_col} + {duration} AS _at, -1 AS _change)))"
    events_df, slicing = slicing.refit(
        rows.selectExpr("*", deltas_expr), ["_at", "_change"]
    )
    counts_df = with_running_aggregates(
        events_df, keys, ["_at", "_change"], slicing, sums={output_col: "_change"}
    )
    return counts_df.filter("_change = 1").drop("_at", "_change")


def join_points_to_intervals(
    intervals_df: DataFrame, start_col: str, end_col: str, points_df: DataFrame
) -> DataFrame:
    """Range join each interval to the points in ``[start_col, end_col)``. A null end means the interval is open-ended.

    ``points_df`` has a single column of distinct dates or timestamps. The join is binned by calendar month, so its cost
    scales with the output size rather than with the cross product of intervals and points.
    """
    (point_col,) = points_df.columns

    def month_index(time_col: str) -> str:
        return f"year({time_col}) * 12 + month({time_col})"

    last_month = points_df.agg(expr(f"max({month_index(point_col)})")).scalar()
    bounded_df = intervals_df.withColumn(
        "_last_month", least(expr(month_index(end_col)), last_month)
    )
    binned_df = bounded_df.filter(
        f"{month_index(start_col)} <= _last_month"
    ).selectExpr(
        *intervals_df.columns,
        f"explode(sequence({month_index(start_col)}, _last_month)) AS _month",
    )
    joined_df = lookup_join(
        binned_df,
        points_df.selectExpr(point_col, f"{month_index(point_col)} AS _month"),
        ["_month"],
    )
    return joined_df.filter(
        f"{point_col} >= {start_col} AND ({end_col} IS NULL OR {point_col} < {end_col})"
    ).drop("_month")
