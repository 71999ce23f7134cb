"""Expressions for language breakdowns: JSON objects that map each language to its share of a repository."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetledger.functions import json_text
from fleetledger.functions.json_text import let

# Fast-path patterns for names and shares that only need whitespace and trailing zeros stripped. A plain name has no
# escapes or JSON delimiters; a plain share has few enough digits to be its own shortest round-trip representation.
_PLAIN_NAME = r'"(?! )[ !#-+\--9;-\[\]-z|~]*+(?<! )"'
_PLAIN_SHARE = r"(?!0\.0000)(?:0|[1-9]\d{0,5}+)(?:\.\d{1,9}+)?+"
_PADDED_PUNCTUATION = r"\s*+([{}:,])\s*+"
_TRAILING_ZEROS = r"(\.\d+?)0++(?=[,}])"


def _is_breakdown_sql(text: str) -> str:
    return json_text.is_flat_object(text, json_text.NUMBER)


def is_breakdown(text: str) -> Column:
    """Check whether the text is a non-empty JSON object with only numeric values. Never null."""
    return expr(f"{text} IS NOT NULL AND {_is_breakdown_sql(text)}")


def is_usable_response(status_code: str = "status_code", body: str = "body") -> Column:
    """Check whether the response is an HTTP 200 with a valid breakdown to store. Never null."""
    return expr(f"{status_code} <=> 200") & is_breakdown(body)


def is_empty_breakdown(text: str) -> Column:
    """Check whether the text is ``{}``, which the API returns for a repository with no code."""
    return expr(json_text.is_empty_object(text))


def quarantine_reason(status_code: str = "status_code", body: str = "body") -> Column:
    """Return a response's quarantine reason: ``no_answer``, ``invalid_json``, ``not_object`` or ``wrong_shape``.

    Null for valid responses, empty breakdowns and non-200 responses, whose bodies are not inspected.
    """
    reason = f"""CASE WHEN _root IS NULL THEN 'invalid_json'
                     WHEN {json_text.is_object_node("_root")} THEN 'wrong_shape' ELSE 'not_object' END"""
    return expr(f"""CASE
        WHEN {status_code} IS NULL THEN 'no_answer'
        WHEN {status_code} <> 200 OR {_is_breakdown_sql(body)} OR {json_text.is_empty_object(body)} THEN NULL
        ELSE {let("_root", json_text.root_node(body), reason)} END""")


def normalise_breakdown(text: str) -> Column:
    """Return the breakdown in its canonical storage format, or null if the text is not a valid breakdown.

    The format is compact, lowercase ASCII JSON. Key order is preserved, a duplicate key keeps its first position
    and its last value, and integers remain distinct from the equivalent floats (``100`` vs. ``100.0``).
    """
    last_share = "element_at(map_values(_pairs), -CAST(array_position(reverse(map_keys(_pairs)), _name) AS INT))"
    normalised_share = let("_share", last_share, json_text.normalise_number("_share"))
    entry = (
        f"concat({json_text.to_ascii_json_string('_name')}, ':', {normalised_share})"
    )
    entries = f"array_join(transform(array_distinct(map_keys(_pairs)), _name -> {entry}), ',')"
    reserialised = let(
        "_pairs",
        f"from_json({text}, 'MAP<STRING, STRING>')",
        f"concat('{{', {entries}, '}}')",
    )
    keys = f"""regexp_extract_all({text}, '"[^"]*+"', 0)"""
    has_unique_keys = let("_names", keys, "size(array_distinct(_names)) = size(_names)")
    minified = rf"IF({text} RLIKE r'\s', regexp_replace({text}, r'{_PADDED_PUNCTUATION}', '$1'), {text})"
    return expr(f"""lower(CASE
        WHEN {json_text.is_flat_object(text, _PLAIN_SHARE, _PLAIN_NAME)} AND {has_unique_keys}
            THEN regexp_replace({minified}, r'{_TRAILING_ZEROS}', '$1')
        WHEN {_is_breakdown_sql(text)} THEN {reserialised} END)""")


def ranked_shares(text: str) -> Column:
    """Parse a breakdown into an array of ``(language, share)`` sorted by share descending, or null if it is invalid.

    Names are lowercased, a duplicate name keeps its last share, and ties are broken by name. The first
    element is the primary language.
    """
    entries = f"map_entries(from_json({text}, 'MAP<STRING, DOUBLE>'))"
    sort_key = "named_struct('negated', -_entry.value, 'language', lower(_entry.key))"
    reversed_entries = f"reverse(transform({entries}, _entry -> {sort_key}))"
    deduplicated = """IF(size(array_distinct(_all.language)) = size(_all), _all,
                   filter(_all, (_one, _place) -> array_position(_all.language, _one.language) = _place + 1))"""
    sorted_entries = f"sort_array({let('_all', reversed_entries, deduplicated)})"
    shares = f"transform({sorted_entries}, _one -> named_struct('language', _one.language, 'share', 0 - _one.negated))"
    return expr(f"IF({_is_breakdown_sql(text)}, {shares}, NULL)")
