"""Parsing of deployment API responses and status JSON, which maps each environment to its health."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetledger.functions import json_text
from fleetledger.functions.json_text import is_object_node, let, member_node

# Deployment API statuses that map to healthy and degraded. Case-sensitive; any other value maps to unknown.
HEALTHY_STATUS = "Healthy"
DEGRADED_STATUSES = ("Suspended", "Progressing", "Missing", "Degraded")

# Envelope key and end marker for a response body. It is random so that a body cannot close or reopen the envelope.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_PARSED_STATUS = f"get(_parsed.{_SENTINEL_KEY}, 0).status"
_PARSED_HEALTH_STATUS = f"{_PARSED_STATUS}.health.status"

_HEALTH_SCHEMA = "health: STRUCT<status: STRING>"
_DETAILS_SCHEMA = f"sync: STRUCT<status: STRING>, resources: ARRAY<STRUCT<kind: STRING, {_HEALTH_SCHEMA}>>"


def _health_result_struct(problem: str, reported: str = "NULL") -> str:
    return f"named_struct('problem', CAST({problem} AS STRING), 'reported', CAST({reported} AS STRING))"


def _parse_by_level(body: str) -> str:
    problem = f"""CASE WHEN _root IS NULL THEN 'invalid_json'
                       WHEN NOT {is_object_node("_root")} THEN 'not_object'
                       WHEN NOT {is_object_node("_status")} OR NOT {is_object_node("_health")} THEN 'wrong_shape' END"""
    result = _health_result_struct(
        problem,
        let("_word", member_node("_health", "status"), json_text.node_string("_word")),
    )
    result = let("_health", member_node("_status", "health"), result)
    result = let("_status", member_node("_root", "status"), result)
    return let("_root", json_text.root_node(body), result)


def _parse_typed(body: str, status_fields: str, on_success: str, fallback: str) -> str:
    """Return ``on_success`` if one typed parse suffices. It can read ``status_fields`` from ``_PARSED_STATUS``.

    The sentinel rules out trailing content, and only a string value can start with an uppercase letter.
    """
    envelope = (
        f"""concat('{{"{_SENTINEL_KEY}":[', {body}, ',{{"{_SENTINEL_KEY}":1}}]}}')"""
    )
    schema = f"{_SENTINEL_KEY} ARRAY<STRUCT<status: STRUCT<{status_fields}>, {_SENTINEL_KEY}: INT>>, corrupt STRING"
    is_valid = f"""_parsed.corrupt IS NULL AND size(_parsed.{_SENTINEL_KEY}) = 2 AND get(_parsed.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} = 1
                AND left({_PARSED_HEALTH_STATUS}, 1) BETWEEN 'A' AND 'Z'"""
    parsed = f"from_json({envelope}, '{schema}', {json_text.STRICT_JSON_OPTIONS})"
    return let("_parsed", parsed, f"IF({is_valid}, {on_success}, {fallback})")


def _parse_response(status_code: str, body: str) -> str:
    """Build a ``(problem, reported)`` struct. The few bodies that fail the typed parse are parsed level by level."""
    parsed_result = _parse_typed(
        body,
        _HEALTH_SCHEMA,
        _health_result_struct("NULL", _PARSED_HEALTH_STATUS),
        _parse_by_level(body),
    )
    non_200_result = _health_result_struct(
        f"IF({status_code} IS NULL, 'no_answer', NULL)"
    )
    return f"IF({status_code} = 200, {parsed_result}, {non_200_result})"


def _classify(status: str) -> str:
    degraded = ", ".join(f"'{name}'" for name in DEGRADED_STATUSES)
    return f"""CASE WHEN {status} = '{HEALTHY_STATUS}' THEN 'healthy'
                    WHEN {status} IN ({degraded}) THEN 'degraded' ELSE 'unknown' END"""


def classify_health(status: str) -> Column:
    """Map a deployment API status to ``healthy``, ``degraded`` or ``unknown``. Never null."""
    return expr(_classify(status))


def parse_health_response(
    status_code: str = "status_code", body: str = "body"
) -> Column:
    """Parse a deployment API response into a struct.

    ``reported`` is the string at ``status.health.status`` for an HTTP 200 response with a valid JSON body, and
    ``health`` is its classification. ``problem`` is null unless the response must be quarantined: ``no_answer``,
    ``invalid_json``, ``not_object``, or ``wrong_shape`` when ``status`` or ``health`` is present but not an object.
    """
    fields = f"'health', {_classify('_read.reported')}, 'reported', _read.reported, 'problem', _read.problem"
    return expr(
        let("_read", _parse_response(status_code, body), f"named_struct({fields})")
    )


def parse_deployment_document(body: str = "body") -> Column:
    """Parse the body of an HTTP 200 response into a struct. A well-formed body is parsed only once.

    ``health`` and ``problem`` are as in ``parse_health_response``. ``sync`` is the string at ``status.sync.status``,
    and ``resources`` contains the ``kind`` and ``health.status`` of each entry in ``status.resources``.
    """

    def build_struct(health_result: str, status: str) -> str:
        health_fields = (
            f"'health', {_classify('_read.reported')}, 'problem', _read.problem"
        )
        struct = f"named_struct({health_fields}, 'sync', _details.sync.status, 'resources', _details.resources)"
        return let("_read", health_result, let("_details", status, struct))

    on_success = build_struct(
        _health_result_struct("NULL", _PARSED_HEALTH_STATUS), _PARSED_STATUS
    )
    fallback = build_struct(
        _parse_by_level(body),
        f"from_json({body}, 'status STRUCT<{_DETAILS_SCHEMA}>').status",
    )
    return expr(
        _parse_typed(body, f"{_HEALTH_SCHEMA}, {_DETAILS_SCHEMA}", on_success, fallback)
    )


def is_transient_error(status_code: str = "status_code") -> Column:
    """Check whether the request is retryable: no response, rate limiting (429) or a server error (5xx)."""
    return expr(
        f"{status_code} IS NULL OR {status_code} = 429 OR {status_code} BETWEEN 500 AND 599"
    )


def _is_status_json_sql(text: str) -> str:
    return f"({json_text.is_flat_object(text, json_text.STRING)} OR {json_text.is_empty_object(text)})"


def is_status_json(text: str) -> Column:
    """Check whether the text is a possibly empty JSON object with only string values. Never null."""
    return expr(f"{text} IS NOT NULL AND {_is_status_json_sql(text)}")


def get_stored_health(text: str, key: str) -> Column:
    """Return the last value for ``key`` in status JSON, or null if the key is missing or the text is invalid."""
    entries = f"map_entries(from_json({text}, 'MAP<STRING, STRING>'))"
    return expr(
        f"IF({_is_status_json_sql(text)}, try_element_at(filter({entries}, _e -> _e.key = {key}), -1).value, NULL)"
    )
