"""Test the q-gram filter and banded alignment against a full edit-distance computation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetledger.llm import passage_index
from fleetledger.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_benchmark_copies,
)
from fleetledger.llm.passage_index import Normaliser, PassageIndex, edit_budgets
from fleetledger.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def points_of(text: str) -> np.ndarray:
    return np.array(list(map(ord, text)), np.uint32)


def min_edit_distance(passage: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for col, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[col] + (passage_char != text_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    inserted, num_deleted = rng.choice([("c", 0), ("", 1), (None, None)])
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        replacement, span_length = (
            (inserted, num_deleted)
            if num_deleted is not None
            else rng.choice([("a", 0), ("", 1), ("b", 1)])
        )
        text = text[:pos] + replacement + text[pos + span_length :]
    return text


@pytest.mark.parametrize(
    ("error_rate", "q", "hits_per_step"), [(0.1, 8, 10**6), (0.2, 4, 300), (0, 5, 50)]
)
def test_finds_exactly_the_matches_within_edit_budget(
    monkeypatch, error_rate, q, hits_per_step
):
    monkeypatch.setattr(passage_index, "_HITS_PER_STEP", hits_per_step)
    rng = random.Random(q)

    def random_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    passages = [
        random_text(80, 80),
        random_text(70, 40),
        random_text(30, 24),
        "ab" * 25,
    ]
    texts = [
        random_text(40)
        + apply_random_edits(rng.choice(passages), rng.randrange(12), rng)
        + random_text(3)
        for _ in range(80)
    ]
    texts += [
        passages[0][:40],
        passages[0][40:],
        passages[0][5:],
        passages[0][:-5],
        passages[2],
        passages[2],
        "",
    ]
    budgets = edit_budgets(np.array(list(map(len, passages))), error_rate, q)
    distances = {
        (t, p): min_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    matches = PassageIndex(pa.array(passages), 80, 20, error_rate, q).matches(
        list(map(points_of, texts))
    )
    actual = {
        (text_idx, passage_idx): edits
        for text_idx, passage_idx, edits in sorted(matches, reverse=True)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= budgets[pair[1]]
    }


def test_finds_every_passage_of_long_excerpt():
    rng = random.Random(1)
    excerpt = "".join(rng.choices("abc", k=150))
    texts = [
        apply_random_edits(excerpt[start : start + 70], rng.randrange(8), rng)
        for start in range(0, 100, 2)
    ]
    passages = [excerpt[start : start + 64] for start in (0, 16, 32, 48, 64, 80, 86)]
    distances = [
        min(min_edit_distance(passage, text) for passage in passages) for text in texts
    ]
    matches = PassageIndex(pa.array([excerpt]), 64, 16, 0.1, 8).matches(
        list(map(points_of, texts))
    )
    actual = {text_idx: edits for text_idx, _, edits in sorted(matches, reverse=True)}
    assert (
        actual
        == {text_idx: edits for text_idx, edits in enumerate(distances) if edits <= 6}
        and 10 < len(actual) < 50
    )


def test_normalises_each_text_independently():
    normalised = Normaliser()(pa.array(["Ünï,  CODE\n42!", "", "...", "? x"]))
    assert ["".join(map(chr, code_points)) for code_points in normalised] == [
        "ünï code 42 ",
        "",
        " ",
        " x",
    ]


@pytest.mark.parametrize("excerpts_per_pass", [10_000, 3])
def test_handles_reworded_copies_partial_copies_and_edge_cases(
    spark, excerpts_per_pass
):
    long_text = generate_text(1, 100)
    short_text = "What is the airspeed of an unladen swallow?"
    null_id_text = generate_text(2, 30)
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (3, "too short"),
        (4, None),
        (5, ""),
        (None, null_id_text),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, f"too short {long_text[:50]} {generate_text(3, 99)}"),
            (4, f"{generate_text(4, 400_000)} {long_text}"),
        ],
        *[
            (5, long_text[200:330].upper().replace(" ", " ** ")),
            (None, f"{null_id_text} {short_text}"),
        ],
        *[(6, "what was the air-speed of an unladen swallow")] * 2,
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "benchmark_copies", "passage"
    )
    result = find_benchmark_copies(
        docs, create_df(spark, items, ITEMS_SCHEMA), excerpts_per_pass=excerpts_per_pass
    )
    assert Counter(
        (row.doc_id, *map(tuple, row.benchmark_copies)) for row in result.collect()
    ) == Counter(
        [
            (1,),
            (2,),
            (3,),
            (4, (1, 0)),
            (5, (1, 0)),
            (None, (None, 0), (2, 0)),
            (6, (2, 3)),
            (6, (2, 3)),
        ]
    )
    clean_df = drop_contaminated(docs, create_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns and set(
        to_multiset(clean_df, "doc_id")
    ) == {(1,), (2,), (3,)}


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_df(spark, [(1, "text")]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_df(spark, []),
            create_df(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="below 1 / q"):
        MatchTolerance(error_rate=0.2, q=8)


def test_query_matches_substring_search_on_sample_data(spark, sample_dir):
    items, docs = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    expected = Counter(
        (
            doc["doc_id"],
            ",".join(
                str(item["item_id"])
                for item in items
                if item["text"].lower() in doc["text"].lower()
            ),
        )
        for doc in docs
    )
    assert (
        to_multiset(benchmark_contamination(spark, sample_dir), "doc_id", "item_ids")
        == expected
    )
