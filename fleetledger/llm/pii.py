"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords. Parsers run only at
those positions, to find the value's boundaries and validate it (see ``pii_parsers``). No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from fleetledger.llm.columns import with_struct_fields
from fleetledger.llm.pii_parsers import KINDS
from fleetledger.llm.texts import map_texts

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_RESULT_TYPE = pa.struct({"personal_spans": pa.list_(_SPAN_TYPE)})


class PiiScanner:
    """Scans individual texts for PII. Keywords match in lowercase, uppercase, title case and capitalised form."""

    def __init__(self):
        parsers_by_anchor: dict[str, list] = {}
        for kind, (parser, anchors) in KINDS.items():
            for anchor in anchors:
                for variant in {
                    anchor,
                    anchor.upper(),
                    anchor.title(),
                    anchor.capitalize(),
                }:
                    parsers_by_anchor.setdefault(variant, []).append((kind, parser))
        self._anchors = ahocorasick.Automaton()
        for variant, parsers in parsers_by_anchor.items():
            self._anchors.add_word(variant, (len(variant), parsers))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each PII span in the text."""
        cursors = dict.fromkeys(KINDS, 0)
        spans_by_kind = {kind: [] for kind in KINDS}
        for last_index, (length, parsers) in self._anchors.iter(text):
            for kind, parser in parsers:
                if last_index + 1 - length >= cursors[kind]:
                    span, cursors[kind] = parser(
                        text, last_index + 1 - length, last_index + 1, cursors[kind]
                    )
                    if span:
                        spans_by_kind[kind].append((kind, *span))
        return [span for spans in spans_by_kind.values() for span in spans]

    def redacted(self, text: str) -> str:
        """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans merge under the first span's tag."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add a ``personal_spans`` array of ``kind``, ``start`` and ``end`` (exclusive, in code points).

    Spans are ordered by kind (email, ip, card, phone, address, account, secret), then by start. Only spans of different
    kinds can overlap. Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicate rows and empty tables pass through. Any existing ``personal_spans`` column is replaced.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [(scanner.spans(text),) for text in texts.to_pylist()],
                _SCAN_RESULT_TYPE,
            )

    return with_struct_fields(
        docs,
        map_texts(docs[text_column], _SCAN_RESULT_TYPE, scan_batches),
        _SCAN_RESULT_TYPE.names,
    )


def redact_personal_data(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with tags, preserving all rows, columns and null texts."""

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.redacted(text) for text in texts.to_pylist()], pa.string()
            )

    text = docs[text_column]
    return docs.withColumn(
        text_column,
        when(text.isNotNull(), map_texts(text, pa.string(), redact_batches)),
    )
