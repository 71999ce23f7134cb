"""Language-agnostic text quality features based on character, word and repetition statistics."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fleetledger.llm.arrays import counts_to_offsets, run_offsets, mix_hash64
from fleetledger.llm.texts import TokenisedTexts, code_points, map_texts

FEATURES = (
    "log_words",
    "log_word_length",
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "long_words",
    "words_without_letters",
    "sentence_ends",
    "lines",
    "variety",
    "commonest_word",
    "stutters",
    "repeated_pairs",
    "repeated_phrases",
)

_PUNCTUATION = [ord(char) for char in ".,;:?'\"()-’“”«»¿¡。、，"]
_SENTENCE_ENDS = [ord(char) for char in ".?!。"]
_PHRASE_WORDS = 5
_HASH_BITS = 40


def text_features(text: Column) -> Column:
    """Return the full text's ``FEATURES`` as an array, or null if it has no words. Most are ratios from 0 to 1."""
    return map_texts(text, pa.list_(pa.float32()), partial(map, measure))


def measure(texts: pa.Array) -> pa.Array:
    """Compute ``text_features`` for an Arrow array."""
    tokens = TokenisedTexts.of(texts)
    word_counts = np.bincount(tokens.text_of, minlength=len(texts))
    features = _spelling_features(tokens, word_counts) | _repetition_features(
        tokens, word_counts
    )
    features["log_words"] = np.log1p(word_counts)
    features["lines"] = np.minimum(
        1, pc.count_substring(texts, "\n").to_numpy() / np.maximum(1, word_counts)
    )
    matrix = np.column_stack([features[name] for name in FEATURES]).astype(np.float32)[
        word_counts > 0
    ]
    offsets = counts_to_offsets((word_counts > 0) * len(FEATURES)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=pa.array(word_counts == 0)
    )


def _spelling_features(
    tokens: TokenisedTexts, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    char_codes, lengths = code_points(tokens.vocabulary)
    characters = char_codes.view("<U1")
    bounds = counts_to_offsets(lengths)

    def count_per_word(char_mask: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(char_mask)[bounds])

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(
            counts_to_offsets(word_values[tokens.entries])[
                counts_to_offsets(word_counts)
            ]
        )

    letters = count_per_word(np.strings.isalpha(characters))
    digits = count_per_word(np.strings.isdigit(characters))
    punctuation = count_per_word(np.isin(char_codes, _PUNCTUATION))
    char_counts = {
        "letters": letters,
        "capitals": count_per_word(np.strings.isupper(characters)),
        "digits": digits,
        "punctuation": punctuation,
        "symbols": lengths - letters - digits - punctuation,
    }
    word_flags = {
        "short_words": (letters > 0) & (letters <= 3),
        "long_words": letters >= 12,
        "words_without_letters": letters == 0,
        "sentence_ends": np.isin(char_codes[bounds[1:] - 1], _SENTENCE_ENDS),
    }
    n_characters = np.maximum(1, sum_per_text(lengths))
    n_words = np.maximum(1, word_counts)
    return (
        {
            name: sum_per_text(values) / n_characters
            for name, values in char_counts.items()
        }
        | {name: sum_per_text(values) / n_words for name, values in word_flags.items()}
        | {"log_word_length": np.log(n_characters / n_words)}
    )


def _repetition_features(
    tokens: TokenisedTexts, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    n_words = np.maximum(1, word_counts)
    n_texts = len(word_counts)
    text_idx, frequencies = _count_ngrams(tokens, 1)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, frequencies - 1)
    is_consecutive_repeat = (tokens.entries[1:] == tokens.entries[:-1]) & (
        tokens.text_of[1:] == tokens.text_of[:-1]
    )
    features = {
        "variety": np.log1p(np.bincount(text_idx, minlength=n_texts))
        / np.log1p(n_words),
        "commonest_word": max_repeats / n_words,
        "stutters": np.bincount(
            tokens.text_of[1:][is_consecutive_repeat], minlength=n_texts
        )
        / n_words,
    }
    for name, ngram_size in (
        ("repeated_pairs", 2),
        ("repeated_phrases", _PHRASE_WORDS),
    ):
        text_idx, frequencies = _count_ngrams(tokens, ngram_size)
        features[name] = np.bincount(text_idx, frequencies - 1, n_texts) / n_words
    return features


def _count_ngrams(
    tokens: TokenisedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and frequency of each distinct word n-gram in each text."""
    n_ngrams = max(0, len(tokens.entries) - ngram_size + 1)
    hashes = np.ones(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        hashes = mix_hash64(
            hashes ^ tokens.entries[shift : shift + n_ngrams].view(np.uint64)
        )
    text_idx = tokens.text_of[:n_ngrams]
    keys = text_idx << _HASH_BITS | (hashes >> 64 - _HASH_BITS).view(np.int64)
    keys = np.sort(keys[text_idx == tokens.text_of[ngram_size - 1 :]])
    bounds = run_offsets(keys)
    return keys[bounds[:-1]] >> _HASH_BITS, np.diff(bounds)
