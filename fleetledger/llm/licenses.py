"""Detect licence notices by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence sentences.
Ordered rules then match sequences of identifiers (see ``license_rules``). A licence mention alone is not a notice.
Sentences without a cue keyword are skipped before normalisation, and the scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetledger.llm.columns import with_struct_fields
from fleetledger.llm.license_rules import (
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    NoticeRule,
    parse_license_names,
    terms_of,
)
from fleetledger.llm.texts import map_texts

# Maximum number of unmatched sentences between two consecutive sentences of a notice.
MAX_SENTENCE_GAP = 3

_CUES = re.compile(
    "|".join(sorted({sentence.cue for sentence in SENTENCE_PATTERNS.values()}))
)
_KNOWN_SENTENCE = re.compile(
    rf"\b(?:{'|'.join(f'(?P<{name}>{sentence.pattern})' for name, sentence in SENTENCE_PATTERNS.items())})"
)
# Notices are often line-wrapped in comments, so a newline only ends a sentence before a blank line or a labelled field.
_SENTENCE_END = re.compile(
    r"""(?<!\b[vV])[.!?]["')\]]?(?=\s)|\n(?=[^\w\n]*+(?:\n|[\w-]++:\s))|\Z"""
)
_PUNCTUATION = re.compile(r"(?:(?!(?<=\d)(?:\.\d|\+))[\W_])+")
_NEGATION = re.compile(r"\b(?:not|never|no longer|\w+n t) (?:be |been |yet )?$")
_WORD = re.compile(r"\w")

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "rule": pa.string(),
        "sentences": pa.list_(pa.string()),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "licenses": pa.list_(pa.string()),
        "terms": pa.string(),
        "notices": pa.list_(_NOTICE_TYPE),
    }
)


@dataclass(frozen=True)
class _SentenceMatch:
    identifier: str
    licenses: list[str]
    number: int
    start: int
    end: int


def scan_licenses(docs_df: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add ``licenses`` (sorted SPDX identifiers), the most restrictive ``terms`` and ``notices`` to each document.

    Each notice has a ``license``, the matched ``rule`` and ``sentences``, and ``start`` and ``end`` code point offsets.
    Texts with no notice, including null and empty texts, get the terms ``none``. Texts are never truncated.
    Rows are scanned independently, so duplicates are preserved and empty input gives an empty result. Existing output
    columns are overwritten.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            has_cue = pc.match_substring_regex(texts, _CUES.pattern, ignore_case=True)
            yield pa.array(
                [
                    _summarise_notices(find_notices(text))
                    for text in pc.if_else(has_cue, texts, "").to_pylist()
                ],
                _SCAN_RESULT_TYPE,
            )

    return with_struct_fields(
        docs_df,
        map_texts(docs_df[text_column], _SCAN_RESULT_TYPE, scan_batches),
        _SCAN_RESULT_TYPE.names,
    )


def _summarise_notices(notices: list[dict]) -> tuple[list[str], str, list[dict]]:
    licenses = sorted({notice["license"] for notice in notices})
    return (
        licenses,
        max(map(terms_of, licenses), key=TERMS.index, default=TERMS[0]),
        notices,
    )


def find_notices(text: str) -> list[dict]:
    """Return the licence notices in ``text``, sorted by start offset."""
    sentences = list(_find_sentence_matches(text))
    notices = []
    for rule in RULES if sentences else ():
        unmatched, idx = [], 0
        while idx < len(sentences):
            matched = _match_rule(rule, sentences, idx)
            if matched:
                notices += _build_notices(rule, matched)
            else:
                unmatched.append(sentences[idx])
            idx += max(1, len(matched))
        sentences = unmatched
    return sorted(notices, key=lambda notice: notice["start"])


def _find_sentence_matches(text: str) -> Iterator[_SentenceMatch]:
    offset = sentence_number = 0
    for boundary in _SENTENCE_END.finditer(text):
        first_char = _WORD.search(text, offset, boundary.end())
        offset = boundary.end()
        if not first_char:
            continue
        sentence_number += 1
        sentence = text[first_char.start() : offset].lower()
        if _CUES.search(sentence):
            for identifier, licenses in _match_sentence_patterns(sentence):
                yield _SentenceMatch(
                    identifier,
                    licenses,
                    sentence_number,
                    first_char.start(),
                    offset - (boundary[0] == "\n"),
                )


def _match_sentence_patterns(sentence: str) -> Iterator[tuple[str, list[str]]]:
    """Yield the identifier and named licences of each pattern that matches the sentence.

    Several patterns can match, because headings and list items often lack a full stop.
    """
    normalised = _PUNCTUATION.sub(" ", sentence).strip().replace("licenc", "licens")
    for match in _KNOWN_SENTENCE.finditer(normalised):
        needs_name = SENTENCE_PATTERNS[match.lastgroup].names_license
        licenses = parse_license_names(normalised, match.end()) if needs_name else []
        if (licenses or not needs_name) and not _NEGATION.search(
            normalised, max(0, match.start() - 20), match.start()
        ):
            yield match.lastgroup, licenses


def _match_rule(
    rule: NoticeRule, sentences: list[_SentenceMatch], start_idx: int
) -> list[_SentenceMatch]:
    """Return the sentences that match ``rule`` starting at ``start_idx``, or an empty list if it does not match."""
    idx = start_idx
    for expected in rule.sentences.split():
        if (
            idx < len(sentences)
            and sentences[idx].identifier == expected.removesuffix("?")
            and (
                idx == start_idx
                or sentences[idx].number - sentences[idx - 1].number
                <= MAX_SENTENCE_GAP + 1
            )
        ):
            idx += 1
        elif not expected.endswith("?"):
            return []
    return sentences[start_idx:idx]


def _build_notices(rule: NoticeRule, sentences: list[_SentenceMatch]) -> list[dict]:
    identifiers = [sentence.identifier for sentence in sentences]
    match_details = {
        "rule": rule.name,
        "sentences": identifiers,
        "start": sentences[0].start,
        "end": sentences[-1].end,
    }
    licenses = (
        [rule.license]
        if rule.license
        else [license_id for sentence in sentences for license_id in sentence.licenses]
    )
    return [{"license": license_id} | match_details for license_id in licenses]
