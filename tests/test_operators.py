"""Test the generic operators against brute-force references, with and without skew handling."""

from __future__ import annotations
from itertools import accumulate, groupby, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from fleetledger.operators import positions
from fleetledger.operators.chunks import map_chunks
from fleetledger.operators.components import connected_components
from fleetledger.operators.keyed import (
    get_latest_records,
    lookup_join,
    split_by_bloom_filter,
    sparse_lookup_join,
)
from fleetledger.operators.pairs import (
    ROWS_PER_TILE_SETTING,
    tile_join_inputs,
    tiled_join,
)
from fleetledger.operators.positions import number_rows, get_page
from fleetledger.operators.sequences import (
    as_runs,
    premerge_runs,
    merge_runs,
    with_lag_lead,
    with_running_aggregates,
    with_rolling_count,
)
from fleetledger.operators.slicing import ROWS_PER_SLICE_SETTING, SLICE_COLUMN, Slicing
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, int]]]:
    rng = Random(2)
    lengths = {"crowded": 300, "steady": 60, "short": 2, "single": 1}
    return {
        key: [
            (time, 0 if key == "steady" else rng.choice([0, 0, 0, 1, 2]))
            for time in sorted(rng.sample(range(900), length))
        ]
        for key, length in lengths.items()
    }


@pytest.fixture
def measured(any_session, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    df = any_session.createDataFrame(rows, "key STRING, time BIGINT, value BIGINT")
    return df, Slicing.measure(df, ["key"], ["time"])


def test_lag_and_lead_cross_slice_boundaries(measured, series):
    df, slicing = measured
    result = with_lag_lead(
        df, ["key"], ["time"], slicing, back=("nullif(value, 0)", -3), ahead=("time", 1)
    )
    assert collect_sorted_rows(result) == sorted(
        (
            key,
            *point,
            points[index - 3][1] or None if index > 2 else None,
            points[index + 1][0] if points[index + 1 :] else None,
        )
        for key, points in series.items()
        for index, point in enumerate(points)
    )


def test_running_aggregates_accumulate_across_slices(measured, series):
    df, slicing = measured
    result = with_running_aggregates(
        df,
        ["key"],
        ["time"],
        slicing,
        sums={"total": "value"},
        maxima={"peak": "time * value"},
    )
    expected = []
    for key, points in series.items():
        totals, peaks = accumulate(value for _, value in points), accumulate(
            (t * value for t, value in points), max
        )
        expected += [
            (key, *point, total, peak)
            for point, total, peak in zip(points, totals, peaks)
        ]
    assert collect_sorted_rows(result) == sorted(expected)


def test_merges_runs_across_slices(measured, series):
    df, slicing = measured
    expected = []
    for key, points in series.items():
        groups = [
            (value, [time for time, _ in group])
            for value, group in groupby(points, lambda point: point[1])
        ]
        for prev_run, (value, times), next_run in zip(
            [(None,), *groups], groups, [*groups[1:], (None, [None])]
        ):
            expected.append(
                (
                    key,
                    value,
                    times[0],
                    times[-1],
                    len(times),
                    prev_run[0],
                    next_run[1][0],
                    times[:3],
                )
            )
    single_row_runs = as_runs(df, "time")
    for runs in (
        single_row_runs,
        premerge_runs(single_row_runs, ["key"], "value", slicing, opening=3),
    ):
        assert collect_sorted_rows(
            merge_runs(runs, ["key"], "value", slicing, opening=3)
        ) == sorted(expected)


def test_rolling_count_excludes_window_lower_bound(measured, series):
    df, slicing = measured
    assert collect_sorted_rows(
        with_rolling_count(df, ["key"], "time", "20", slicing, "recent")
    ) == sorted(
        (
            key,
            time,
            value,
            sum(time - 20 < other_time <= time for other_time, _ in points),
        )
        for key, points in series.items()
        for time, value in points
    )


def test_splits_only_skewed_key_into_balanced_slices(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE_SETTING, "2000")
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "IF(id < 80000, 0, id) AS time", "id"
    )
    sizes = collect_sorted_rows(
        Slicing.measure(df, ["key"], ["time", "id"])
        .assign(df, ["time", "id"])
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert {key for key, slice_id, _ in sizes if slice_id is not None} == {-1}
    assert max(size for *_, size in sizes) < 5_000
    assert sum(size for *_, size in sizes) == 90_000


def test_lookup_join_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id", "md5(string(id)) AS load"
    )
    joined = lookup_join(
        df,
        get_latest_records(df, ["key"], ["id"]).selectExpr("key", "id AS last"),
        ["key"],
        "left",
    )
    summary = joined.groupBy("key").agg({"load": "max", "last": "max"})
    assert len(summary.collect()) == 60_001
    assert "skew=true" in summary._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(11, [3, 3, 5]), (9, [3, 3, 3]), (2, [0, 0, 2]), (0, [0, 0, 0])],
)
def test_assigns_remainder_to_last_chunk(strained, count, sizes):
    chunks = number_rows(
        strained.range(count).selectExpr("-id AS value"), ["value"]
    ).chunks(3)
    chunk_ids = [chunk_id for chunk_id, size in enumerate(sizes) for _ in range(size)]
    assert collect_sorted_rows(chunks) == [
        (index + 1 - count, index, chunk_id) for index, chunk_id in enumerate(chunk_ids)
    ]


@pytest.mark.parametrize(
    ("top_rows", "sampled_keys"), [(1000, 1000), (0, 1000), (0, 60), (0, 1)]
)
def test_pagination_has_no_overlaps_or_gaps(
    strained, monkeypatch, top_rows, sampled_keys
):
    monkeypatch.setattr(positions, "TOP_ROWS", top_rows)
    monkeypatch.setattr(positions, "_SAMPLED_KEYS", sampled_keys)
    df = strained.range(250).selectExpr("string(id % 2) AS label", "id")
    paged_rows = [
        row
        for start in (0, 100, 200, 300)
        for row in collect_sorted_rows(get_page(df, ["label", "id"], start, 100))
    ]
    assert paged_rows == [
        (*row, index) for index, row in enumerate(collect_sorted_rows(df))
    ]


def test_page_at_large_offset_sorts_only_nearby_rows(spark, monkeypatch):
    row_counts = []

    def number_rows_spy(df, order):
        row_counts.append((numbered := number_rows(df, order)).row_count)
        return numbered

    monkeypatch.setattr(positions, "number_rows", number_rows_spy)
    assert collect_sorted_rows(
        get_page(spark.range(1_000_000), ["id"], 600_000, 2)
    ) == [(600_000, 600_000), (600_001, 600_001)]
    assert collect_sorted_rows(get_page(spark.range(1_000_000), ["id"], 7, 1)) == [
        (7, 7)
    ]
    assert len(row_counts) == 1 and row_counts[0] < 30_000


def test_rejects_invalid_chunk_count_and_page_offset(spark):
    with pytest.raises(ValueError):
        number_rows(spark.range(25), ["id"]).chunks(0)
    with pytest.raises(ValueError):
        get_page(spark.range(25), ["id"], -1, 5)


def test_map_chunks_calls_function_once_per_chunk_with_shared_kwargs(spark):
    def summarise_chunk(chunk: pa.RecordBatchReader, label: str) -> pa.Table:
        ids = chunk.read_all()["id"].to_pylist()
        assert ids == list(range(ids[0], ids[-1] + 1))
        return pa.table(
            {
                "first": ids[:1],
                "rows": [len(ids)],
                "tag": [f"{label}{TaskContext.get().partitionId()}"],
            }
        )

    numbered = number_rows(spark.range(36_002), ["id"])
    result = map_chunks(
        numbered,
        summarise_chunk,
        "first BIGINT, rows BIGINT, tag STRING",
        3,
        label="worker",
    )
    assert collect_sorted_rows(result) == [
        (0, 12_000, "worker0"),
        (12_000, 12_000, "worker1"),
        (24_000, 12_002, "worker2"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(strained):
    df = strained.range(200_000)
    keys_df = strained.range(0, 400_000, 100)
    candidate_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["id"])
    assert (
        candidate_df.count() + unmatched_df.count() == 200_000
        and candidate_df.count() < 2010
    )
    assert collect_sorted_rows(candidate_df.filter("id % 100 = 0")) == [
        (key,) for key in range(0, 200_000, 100)
    ]


def test_tiled_join_emits_each_pair_once_with_bounded_tile_size(strained):
    left = strained.range(60).selectExpr("least(id, 3) AS key", "id AS one")
    right = strained.range(40).selectExpr("least(id, 3) AS key", "id AS other")
    expected = [
        (min(a, 3), a, b)
        for a, b in product(range(60), range(40))
        if min(a, 3) == min(b, 3)
    ]
    assert collect_sorted_rows(tiled_join(left, right, ["key"])) == expected
    tiled_left, _, join_keys = tile_join_inputs(left, right, ["key"])
    assert max(collect_sorted_rows(tiled_left.groupBy(*join_keys).count(), "count")) < (
        10,
    )


def make_sets_df(spark, sets):
    """Create a DataFrame of sets in a session that treats signatures shared by more than ten rows as skewed."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TILE_SETTING, "10")
    rows = [(class_id, 0, sorted(items)) for class_id, items in enumerate(sets)]
    return session.createDataFrame(
        rows, "class_id BIGINT, scope INT, items ARRAY<INT>"
    ).checkpoint()


def test_sparse_lookup_join_matches_left_join(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id INT, name STRING"
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (3, "y"), (None, "z")], "id INT, note STRING"
    )
    result = sparse_lookup_join(df, lookup_df, ["id"]).select("name", "id", "note")
    assert collect_sorted_rows(result) == [
        ("a", 1, "x"),
        ("b", 1, "x"),
        ("c", 2, None),
        ("d", None, None),
    ]


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = Random(4).sample(range(200), 200)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 1_400)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
        (9_000, 9_000),
    ]
    expected = [
        (-2, -3),
        (-1, -3),
        *((n, 0) for n in range(1, 200)),
        *((n, 1_000) for n in [*range(1_001, 1_400), 1_500]),
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                spark.createDataFrame(edges, "one BIGINT, other BIGINT")
            )
        )
        == expected
    )
