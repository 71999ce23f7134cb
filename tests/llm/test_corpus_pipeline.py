"""Test the pipeline on a synthetic corpus with an injected test case for each stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from fleetledger.llm.tables import SCHEMAS
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 40)
CORRUPTED_DOC_IDS = range(0, 60, 4)
PLANTED_DOCS = [
    *[
        (100, None),
        (101, ""),
        (102, generate_text(1, 300)),
        (103, generate_text(2, 300).replace(" ", "  ", 3)),
    ],
    *[(104, generate_text(104, 300))] * 2,
    *[
        (105, f"{generate_text(105, 200)} {BENCHMARK_ITEM}"),
        (106, f"{generate_text(106, 200)} ann@example.org"),
        (None, generate_text(107, 300)),
    ],
    (108, generate_text(108, 60_000)),
]


def write_corpus(spark, folder, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Run each stage with extra input columns and return the outputs by stage name."""
    texts = [
        (
            doc_id,
            generate_text(doc_id, 300).replace(
                " ", " | " if doc_id in CORRUPTED_DOC_IDS else " "
            ),
        )
        for doc_id in range(60)
    ]
    rows = [
        (*row, None, [None, "web", "web"][index % 3], len(row[1] or ""))
        for index, row in enumerate(texts + PLANTED_DOCS)
    ]
    labels = [(doc_id, int(doc_id not in CORRUPTED_DOC_IDS), 0) for doc_id in range(40)]
    folder = write_corpus(
        spark,
        tmp_path_factory.mktemp("llm"),
        documents=rows,
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, with_conflicting_columns(docs, "before", "size", "epoch"), folder
        ).write.parquet(f"{folder}/{name}")
        docs = results[name] = spark.read.parquet(f"{folder}/{name}")
    return results


def test_each_filter_drops_only_expected_documents(stages):
    clean_ids = [doc_id for doc_id in range(60) if doc_id not in CORRUPTED_DOC_IDS]
    expected = {
        "quality": [102, 103, 104, 104, 105, 106, None, 108],
        "near_duplicates": [104, 105, 106, None, 108],
        "decontamination": [104, 106, None, 108],
        "personal_data": [104, 106, None, 108],
    }
    for name, retained_ids in expected.items():
        assert stages[name].schema.toDDL() == SCHEMAS["documents"].replace(", ", ",")
        assert to_multiset(stages[name], "doc_id") == Counter(
            (doc_id,) for doc_id in clean_ids + retained_ids
        ), name


def test_redaction_changes_only_documents_with_pii(stages):
    (changed,) = stages["personal_data"].exceptAll(stages["decontamination"]).collect()
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        106,
        f"{generate_text(106, 200)} [EMAIL]",
        len(changed.text),
    )


def test_mixing_upsamples_and_downsamples_filtered_documents(stages):
    mixed = to_multiset(stages["mixing"], *corpus_pipeline.COLUMNS)
    filtered = to_multiset(stages["personal_data"])
    assert set(mixed) < set(filtered) and 1 < max(mixed.values()) <= 3


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path), f"{tmp_path}/out"
    )
    assert result.collect() == [] and result.columns == [
        *corpus_pipeline.COLUMNS,
        "size",
        "epoch",
    ]
    assert {folder.name for folder in (tmp_path / "out").iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
