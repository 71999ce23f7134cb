"""Composable Spark SQL fragments for strict JSON parsing and canonical serialisation.

Spark's JSON functions are lenient: they ignore content after the first value, coerce numbers to strings and return
null for both missing keys and malformed documents. Validating API responses requires distinguishing these cases.
"""

from __future__ import annotations

STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

# JSON grammar tokens (RFC 8259). Possessive quantifiers keep matching linear-time and avoid stack growth.
WHITESPACE = r"[ \t\n\r]*+"
STRING = r'"\w*+(?:"|(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Spark's JSON parser rejects documents nested 1,000 levels deep.
_MAX_PARSE_DEPTH = 500


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_flat_object(text: str, value_pattern: str, key_pattern: str = STRING) -> str:
    """Check whether the text is exactly one non-empty JSON object whose values all match ``value_pattern``."""
    entry = (
        f"{WHITESPACE}{key_pattern}{WHITESPACE}:{WHITESPACE}{value_pattern}{WHITESPACE}"
    )
    return rf"({text} RLIKE r'\A{WHITESPACE}\{{{entry}(?:,{entry})*+\}}{WHITESPACE}\z')"


def is_empty_object(text: str) -> str:
    """Check whether the text is ``{}``, ignoring whitespace."""
    return rf"({text} RLIKE r'\A{WHITESPACE}\{{{WHITESPACE}\}}{WHITESPACE}\z')"


def _truncate_nesting(text: str) -> str:
    """Replace containers deeper than ``_MAX_PARSE_DEPTH`` with 0 so Spark can parse the JSON, preserving validity.

    The text is split at brackets, and each segment's depth is derived from the number of opening brackets so far.
    Sorting segments by depth yields every container with its nested containers set to 0, which a regex can validate.
    """
    segments = rf"""regexp_extract_all({text}, r'(?s)[\[\]{{}}](?:[^\[\]{{}}"]++|"(?:[^"\\]++|\\.)*+"?)*+', 0)"""
    indexed = f"transform({segments}, (_text, _at) -> struct(left(_text, 1) IN ('[', '{{') opens, _at place, _text text))"
    depth = "IF(_p.opens, 2 * (_n - _closers) + 1 - _p.place, _p.place - 2 * _n - 1)"
    with_depth = f"transform(_sorted, (_p, _n) -> struct(_p.place place, {depth} depth, _p.opens opens, _p.text text))"
    with_depth = let("_closers", "array_position(_sorted.opens, true) - 1", with_depth)
    with_depth = let("_sorted", f"sort_array({indexed})", with_depth)

    inner = "IF(_p.opens, _p.text, left(_p.text, 1))"
    outer = "IF(_p.opens, '', concat(' 0 ', substr(_p.text, 2)))"
    parts = f"""array(struct(_p.depth + IF(_p.opens, 0, 1) depth, _p.place place, {inner} text),
                      struct(_p.depth depth, _p.place place, {outer} text))"""
    by_depth = (
        f"array_join(sort_array(flatten(transform(_pieces, _p -> {parts}))).text, '')"
    )
    value = f"{WHITESPACE}(?:{STRING}|{NUMBER}|true|false|null){WHITESPACE}"
    member = f"{WHITESPACE}{STRING}{WHITESPACE}:{value}"
    flat_container = rf"\[(?:{value}(?:,{value})*+|{WHITESPACE})\]|\{{(?:{member}(?:,{member})*+|{WHITESPACE})\}}"
    retained_text = f"""CASE WHEN _p.depth + IF(_p.opens, 0, 1) <= {_MAX_PARSE_DEPTH} THEN _p.text
                    WHEN _p.depth = {_MAX_PARSE_DEPTH} THEN {outer} END"""
    truncated = f"array_join(transform(sort_array(_pieces), _p -> {retained_text}), '')"
    validated = let(
        "_pieces",
        with_depth,
        rf"IF({by_depth} RLIKE r'\A 0 {WHITESPACE}(?:{flat_container})*+\z', {truncated}, NULL)",
    )
    may_exceed_depth = (
        rf"{text} RLIKE r'\A{WHITESPACE}(?:[\[{{][^\[{{]*+){{{_MAX_PARSE_DEPTH}}}+'"
    )
    return f"IF({may_exceed_depth}, {validated}, {text})"


def root_node(text: str) -> str:
    """Return the document's root node, or null unless the text is exactly one JSON value (of any depth).

    A node is a string whose first character indicates its type: ``{`` for an object, or ``s`` followed by the decoded
    value for a string. Since every string in the document gets this prefix, none can be mistaken for the sentinel
    appended here to detect trailing content.
    """
    tagged = rf"""regexp_replace({_truncate_nesting(text)}, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')"""
    items = f"""from_json(concat('[', {tagged}, ',"end"]'), 'ARRAY<STRING>', {STRICT_JSON_OPTIONS})"""
    return let(
        "_items",
        items,
        "IF(size(_items) = 2 AND get(_items, 1) = 'end', nvl(_items[0], 'null'), NULL)",
    )


def member_node(node: str, key: str) -> str:
    """Return the node for the last occurrence of ``key``, or null if it is missing or ``node`` is not an object."""
    entries = f"map_entries(from_json(IF({is_object_node(node)}, {node}, NULL), 'MAP<STRING, STRING>'))"
    values = f"transform(filter({entries}, _entry -> _entry.key = 's{key}'), _entry -> nvl(_entry.value, 'null'))"
    return f"try_element_at({values}, -1)"


def is_object_node(node: str) -> str:
    """Check whether the node is an object. Null for a missing node."""
    return f"startswith({node}, '{{')"


def node_string(node: str) -> str:
    """Return the value of a string node, or null for any other type."""
    return f"IF(startswith({node}, 's'), substr({node}, 2), NULL)"


def to_ascii_json_string(value: str) -> str:
    """Serialise the value as a quoted JSON string, escaping all characters outside printable ASCII."""
    segments = f"regexp_extract_all(btrim(to_json(array({value})), '[]'), r'[ -~]++|[^ -~]++', 0)"
    escaped = r"regexp_replace(hex(encode(_piece, 'UTF-16BE')), '(....)', r'\\u$1')"
    return f"array_join(transform({segments}, _piece -> IF(_piece RLIKE '^[ -~]', _piece, {escaped})), '')"


def normalise_number(token: str) -> str:
    """Normalise a JSON number: ``80.50`` to ``80.5``, ``1E-5`` to ``1e-05``; ``100`` and ``100.0`` are unchanged."""
    candidates = "transform(sequence(0, 16), _digits -> format_string(concat('%.', string(_digits), 'e'), _number))"
    scientific = f"get(filter({candidates}, _spelling -> CAST(_spelling AS DOUBLE) = _number), 0)"
    fixed_point = f"CAST(CAST({scientific} AS DECIMAL(38, 21)) AS STRING)"
    formatted_float = rf"""CASE
        WHEN _number = 0 OR abs(_number) = DOUBLE('Infinity') THEN CAST(_number AS STRING)
        WHEN abs(_number) >= 1e-4 AND abs(_number) < 1e16 THEN regexp_replace({fixed_point}, r'(\.\d+?)0*$', '$1')
        ELSE regexp_replace({scientific}, r'\.?0*e', 'e') END"""
    as_double = f"""CAST(btrim({token}, '"') AS DOUBLE)"""
    return rf"IF({token} RLIKE r'^-?\d+$', IF({token} = '-0', '0', {token}), {let('_number', as_double, formatted_float)})"
