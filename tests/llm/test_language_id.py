"""Test mixed-language detection on synthetic languages, and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fleetledger.llm import language_id
from fleetledger.llm.language_id import (
    identify_languages,
    maximise_likelihood,
    train_language_model,
)
from fleetledger.llm.queries import document_languages
from fleetledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang STRING, text STRING"
SYLLABLES = {
    "north": "kra sten vik bro dal en ur sko".split(),
    "south": "la mi no en ción que sa to".split(),
    "east": "ка ли мо ну ре ст".split(),
}


def generate_language_text(language: str, num_words: int, seed: int = 99) -> str:
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 300, seed))
        for language in SYLLABLES
        for seed in range(5)
    ]
    invalid_rows = [(None, "zzz"), ("numbers", "12 34"), ("silent", None)]
    return train_language_model(
        with_conflicting_columns(
            create_df(spark, rows + invalid_rows, LABELLED_SCHEMA), "cell", "n"
        )
    )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["east", "north", "south"]


def test_em_recovers_proportions():
    likelihoods = np.array([[1] * 30 + [0.01] * 70, [0.01] * 30 + [1] * 70], np.float32)
    proportions, _ = maximise_likelihood(likelihoods, np.array([100]), np.ones((2, 1)))
    assert proportions[:, 0] == pytest.approx([0.3, 0.7], abs=0.01)


def test_detects_mixtures_and_penalises_extra_languages(spark, model):
    mixtures = [
        {"north": 200},
        {"south": 140, "north": 60},
        {"east": 100, "north": 60, "south": 40},
    ]
    texts = [
        " ".join(generate_language_text(*component) for component in mixture.items())
        for mixture in mixtures
    ]
    docs = create_df(
        spark, enumerate([*texts, f"{texts[0]} {generate_language_text('east', 1)}"])
    )
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    for row, mixture in zip(predictions, [*mixtures, mixtures[0]]):
        assert [component.lang for component in row.languages] == list(mixture)
        assert [component.share for component in row.languages] == pytest.approx(
            [n / 200 for n in mixture.values()], abs=0.04
        )
        assert row.lang_pred == row.languages[0].lang and row.score == pytest.approx(
            row.languages[0].share
        )
    assert (
        len(
            identify_languages(docs.filter("doc_id = 3"), model, penalty=0)
            .first()
            .languages
        )
        == 2
    )


def test_detects_mixtures_in_text_without_spaces(spark, model):
    unspaced_text = (
        generate_language_text("east", 600) + generate_language_text("north", 200)
    ).replace(" ", "")
    predictions = identify_languages(
        create_df(spark, [(1, unspaced_text), (2, "vik")], partitions=1), model
    ).orderBy("doc_id")
    assert [
        [component.lang for component in row.languages] for row in predictions.collect()
    ] == [["east", "north"], ["north"]]


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{generate_language_text('north', 150_000)} {generate_language_text('south', 250_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀"),
        (None, "Лимо!"),
        (4, "vik"),
        (4, "vik"),
        (5, long_mixed_text),
        (6, "漢"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows), "score", "lang_pred"), model
    )
    assert to_multiset(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0", "size(languages)")
    ) == Counter(
        [(doc_id, "und", False, 0) for doc_id in (1, 2, 3)]
        + [
            (None, "east", True, 1),
            (4, "north", True, 1),
            (4, "north", True, 1),
            (5, "south", True, 2),
        ]
        + [(6, "east", True, 1)]
    )


def test_handles_empty_tables(spark, model):
    assert identify_languages(create_df(spark, []), model).collect() == []
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert to_multiset(
        identify_languages(create_df(spark, [(1, "text")]), empty_model),
        "lang_pred",
        "score",
    ) == {("und", 0): 1}


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            create_df(
                spark, [(language, "text") for language in SYLLABLES], LABELLED_SCHEMA
            )
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        document_languages(spark, sample_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    held_out_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert (
        0.15 < len(held_out_correct) / len(rows) < 0.25
        and np.mean(held_out_correct) >= 0.98
    )
