"""Identify the languages of a document and their proportions (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, estimated from all labelled text. A word's
likelihood under a language is computed from its n-grams, and a document is a mixture that draws each word from one
language. Expectation-maximisation (EM) estimates the mixture weights. An additional language is selected only if it
improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import counts_to_offsets, mix_hash64, expand_ranges
from fleetledger.llm.columns import with_struct_fields
from fleetledger.llm.texts import (
    BATCH_BYTES,
    TokenisedTexts,
    code_points,
    iter_text_batches,
    map_texts,
    sanitise_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BUCKETS = 1 << 17
# The model is broadcast and takes half a megabyte per language, regardless of corpus size.
MAX_LANGUAGES = 256

# Smoothing weight of the average distribution across languages, so that no n-gram has zero probability.
_BACKGROUND_WEIGHT = 0.01
# Lower bound on a word's likelihood under any language, relative to its most likely language.
_OUTLIER_WORD_PROBABILITY = 1e-4
_EM_STEPS = 8
_SPACE = ord(" ")
_MAX_WORD_LENGTH = 32
_TOKEN_PATTERN = re.compile(rf"\S{{1,{_MAX_WORD_LENGTH}}}")

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names, log priors from document counts, and log probabilities by n-gram bucket and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_ngrams: np.ndarray


def train_language_model(
    docs_df: DataFrame, *, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Train an n-gram model on the labelled rows. Each task pre-aggregates its n-grams, so only counts are shuffled.

    Rows with no label or no letters contribute no n-grams, and duplicate rows are counted each time. Input with no
    usable text gives a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs_df.select(
        docs_df[language_column].alias("lang"),
        sanitise_text(docs_df[text_column]).alias("text"),
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(NGRAM_BUCKETS))
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts_by_language[
                        languages.index(language.as_py())
                    ] += _count_ngrams(texts)
        for language, bucket_counts in counts_by_language.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": (language * NGRAM_BUCKETS + buckets).astype(np.int32),
                    "n": bucket_counts[buckets],
                }
            )

    grouped_counts = labelled_df.mapInArrow(
        count_partition_ngrams, "cell INT, n DOUBLE"
    ).groupBy("cell")
    sparse_counts = grouped_counts.agg(F.sum("n").cast("float").alias("n")).toArrow()
    ngram_counts = np.zeros((len(languages), NGRAM_BUCKETS), np.float32)
    ngram_counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts[
        "n"
    ].to_numpy()
    return _estimate_model(doc_counts, ngram_counts)


def _estimate_model(
    documents: dict[str, int], ngram_counts: np.ndarray
) -> LanguageModel:
    has_ngrams = ngram_counts.any(axis=1)
    languages = [
        name for name, is_observed in zip(documents, has_ngrams) if is_observed
    ]
    frequencies = ngram_counts[has_ngrams] / ngram_counts[has_ngrams].sum(
        axis=1, keepdims=True
    )
    background = frequencies.sum(axis=0) / max(1, len(frequencies)) + 1 / NGRAM_BUCKETS
    doc_counts = np.array([documents[name] for name in languages], float)
    log_ngrams = np.log(
        (1 - _BACKGROUND_WEIGHT) * frequencies + _BACKGROUND_WEIGHT * background
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / max(1, doc_counts.sum())),
        np.ascontiguousarray(log_ngrams.T),
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    penalty: float = 12.0,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (each ``lang`` and its ``share`` of the words, largest first).

    Each language after the first costs ``penalty`` plus half the log of the word count. ``score`` is the share of
    ``lang_pred`` in a multilingual document, and its posterior probability otherwise.

    Null texts, texts with no letters, and all texts if the model has no languages, get ``und``, a score of 0 and an
    empty language list. Texts are never truncated, and ties are broken by language name. Rows are scored independently,
    so duplicates are preserved and empty input gives an empty result. Existing output columns are overwritten.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    batch_bytes = min(BATCH_BYTES, 8 * BATCH_BYTES // max(1, len(model.languages)))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch in batches:
            yield from (
                _predict_languages(texts, local_model, penalty, batch_bytes)
                for texts in iter_text_batches(batch, batch_bytes)
            )

    return with_struct_fields(
        docs_df,
        map_texts(docs_df[text_column], _PREDICTION_TYPE, predict_batches),
        _PREDICTION_TYPE.names,
    )


class _NormalisedVocabulary:
    """Lowercased, space-padded vocabulary words, with non-letter ASCII characters replaced by spaces."""

    def __init__(self, vocabulary: pa.Array):
        points, word_lengths = code_points(pc.utf8_lower(vocabulary))
        is_letter = np.strings.isalpha(points.view("<U1"))
        padded_offsets = counts_to_offsets(word_lengths + 2)
        self.has_letter = (
            np.diff(counts_to_offsets(is_letter)[counts_to_offsets(word_lengths)]) > 0
        )
        self._word_at = np.repeat(np.arange(len(word_lengths)), word_lengths + 2)
        self._points = np.full(padded_offsets[-1], _SPACE, np.uint64)
        self._points[expand_ranges(padded_offsets[:-1] + 1, word_lengths)] = np.where(
            is_letter | (points > 127), points, _SPACE
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the word indices and hash buckets of all non-blank n-grams, in word order."""
        is_content = (self._points != _SPACE) & self.has_letter[self._word_at]
        hashes = np.ones(len(is_content) + 1, np.uint64)
        has_content = np.zeros(len(is_content) + 1, bool)
        for shift in range(min(MAX_NGRAM_LENGTH, len(is_content))):
            hashes = mix_hash64(hashes[:-1] ^ self._points[shift:])
            has_content = has_content[:-1] | is_content[shift:]
            starts = np.flatnonzero(
                has_content & (self._word_at[: len(hashes)] == self._word_at[shift:])
            )
            yield self._word_at[starts], (hashes[starts] & (NGRAM_BUCKETS - 1)).astype(
                np.int64
            )


def _tokenise(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts, splitting long tokens so that scripts written without spaces can be modelled as word mixtures."""
    tokens = TokenisedTexts.of(texts)
    is_too_long = pc.utf8_length(tokens.vocabulary).to_numpy() > _MAX_WORD_LENGTH
    if not is_too_long.any():
        return tokens
    needs_split = (
        np.bincount(tokens.text_of[is_too_long[tokens.entries]], minlength=len(texts))
        > 0
    )
    split_texts = [
        " ".join(_TOKEN_PATTERN.findall(text))
        for text in texts.filter(needs_split).to_pylist()
    ]
    return TokenisedTexts.of(
        pc.replace_with_mask(texts, needs_split, pa.array(split_texts, texts.type))
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    tokens = _tokenise(texts)
    word_counts = np.bincount(tokens.entries)
    ngram_counts = np.zeros(NGRAM_BUCKETS)
    for vocabulary in iter_text_batches(tokens.vocabulary):
        for word_idx, buckets in _NormalisedVocabulary(vocabulary).ngrams():
            ngram_counts += np.bincount(buckets, word_counts[word_idx], NGRAM_BUCKETS)
        word_counts = word_counts[len(vocabulary) :]
    return ngram_counts


def _word_likelihoods(
    vocabulary: _NormalisedVocabulary, model: LanguageModel
) -> np.ndarray:
    """Return likelihoods by language and word, relative to each word's most likely language.

    The summed log probabilities are scaled down because n-grams overlap.
    """
    log_likelihoods = np.zeros(
        (len(vocabulary.has_letter), len(model.languages)), np.float32
    )
    for word_idx, buckets in vocabulary.ngrams():
        word_offsets = np.flatnonzero(np.diff(word_idx, prepend=-1))
        log_likelihoods[word_idx[word_offsets]] += np.add.reduceat(
            model.log_ngrams.take(buckets, axis=0), word_offsets
        )
    log_likelihoods = np.ascontiguousarray(log_likelihoods.T) / MAX_NGRAM_LENGTH
    return (
        np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        + _OUTLIER_WORD_PROBABILITY
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float, batch_bytes: int
) -> pa.Array:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    tokens = _tokenise(texts)
    if not model.languages or not len(tokens.entries):
        return pa.array(predictions, _PREDICTION_TYPE)
    vocab_batches = map(
        _NormalisedVocabulary, iter_text_batches(tokens.vocabulary, batch_bytes)
    )
    has_letter, vocab_likelihoods = map(
        np.hstack,
        zip(
            *(
                (batch.has_letter, _word_likelihoods(batch, model))
                for batch in vocab_batches
            )
        ),
    )
    if (token_mask := has_letter[tokens.entries]).any():
        doc_lengths = np.bincount(tokens.text_of[token_mask])
        likelihoods = vocab_likelihoods.take(tokens.entries[token_mask], axis=1)
        weights, scores = select_mixtures(
            likelihoods, doc_lengths[doc_lengths > 0], model.log_priors, penalty
        )
        for doc_idx, shares, score in zip(
            np.flatnonzero(doc_lengths), weights.T.tolist(), scores.tolist()
        ):
            language_shares = sorted(
                (pair for pair in zip(model.languages, shares) if pair[1]),
                key=lambda pair: -pair[1],
            )
            predictions[doc_idx] = (language_shares[0][0], score, language_shares)
    return pa.array(predictions, _PREDICTION_TYPE)


def select_mixtures(
    likelihoods: np.ndarray, sizes: np.ndarray, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best mixture weights by language and document, and a score per document.

    ``sizes`` gives the number of consecutive words in each document. The candidates are the best single language and
    the top-k languages (k >= 2) by weight in the full mixture. The full mixture's likelihood is an upper bound for
    every subset, so most documents need no further EM runs.
    """
    num_languages = len(likelihoods)
    doc_idx = np.arange(len(sizes))
    single_loglik = np.add.reduceat(
        np.log(likelihoods), counts_to_offsets(sizes)[:-1], axis=1, dtype=float
    )
    posteriors = np.exp(
        single_loglik
        + log_priors[:, None]
        - (single_loglik + log_priors[:, None]).max(axis=0)
    )
    best_language = posteriors.argmax(axis=0)
    best_loglik = single_loglik[best_language, doc_idx]
    scores = 1 / posteriors.sum(axis=0)
    best_weights = (np.arange(num_languages)[:, None] == best_language).astype(float)

    full_weights, full_loglik = maximise_likelihood(
        likelihoods, sizes, np.ones_like(single_loglik)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    language_penalty = penalty + np.log(sizes) / 2
    for num_extra in range(1, num_languages):
        can_improve = full_loglik - num_extra * language_penalty > best_loglik
        if not can_improve.any():
            break
        initial_weights = (full_weights * (ranks <= num_extra))[:, can_improve]
        weights, loglik = maximise_likelihood(
            likelihoods[:, np.repeat(can_improve, sizes)],
            sizes[can_improve],
            initial_weights,
        )
        penalised_loglik = loglik - num_extra * language_penalty[can_improve]
        improved = penalised_loglik > best_loglik[can_improve]
        update_idx = doc_idx[can_improve][improved]
        best_loglik[update_idx], best_weights[:, update_idx], scores[update_idx] = (
            penalised_loglik[improved],
            weights[:, improved],
            weights[:, improved].max(axis=0),
        )
    return best_weights, scores


def maximise_likelihood(
    likelihoods: np.ndarray, sizes: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's mixture weights and log-likelihood. Zero weights in ``start`` stay zero."""
    doc_offsets = counts_to_offsets(sizes)[:-1]
    weights = start / start.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(weights.astype(np.float32), sizes, axis=1)
        expected_counts = np.add.reduceat(
            joint / joint.sum(axis=0), doc_offsets, axis=1
        ).astype(float)
        weights = expected_counts / expected_counts.sum(axis=0)
    marginals = (
        likelihoods * np.repeat(weights.astype(np.float32), sizes, axis=1)
    ).sum(axis=0)
    return weights, np.add.reduceat(np.log(marginals), doc_offsets, dtype=float)
