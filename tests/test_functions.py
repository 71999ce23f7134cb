"""Test column functions against Python's JSON and datetime handling. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetledger.functions import health, languages, times
from fleetledger.functions.identifiers import fill_template, record_id
from fleetledger.plans.catalog.environments import Environments
from tests.messy import (
    EDGE_CASE_BREAKDOWNS,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_STATUSES,
    EDGE_CASE_TEXTS,
)
from tests.tables import document

INVALID = object()

spaces = st.sampled_from(["", "", " ", "\n  ", "\t\r"])
names = st.one_of(
    st.sampled_from(
        ["Go", "go", "C#", "Vim Script", "É", "1.50", "a ", " a", "a  b", "x: 1.0,"]
    ),
    st.text(max_size=5),
)
numbers = st.one_of(
    st.sampled_from(
        [
            "100",
            "100.0",
            "80.50",
            "1.000",
            "-0",
            "-0.0",
            "0.0001",
            "0.00001",
            "1E2",
            "1e16",
            "1e999",
            "2e23",
        ]
    ),
    st.from_regex(r"(0|[1-9][0-9]{0,7})(\.[0-9]{1,7})?", fullmatch=True),
    st.floats(0, 100).map(repr),
    st.floats(-1e30, 1e30).map("{:.11e}".format),
    st.integers(-(10**25), 10**25).map(str),
)


def json_strings(texts):
    return st.builds(json.dumps, texts, ensure_ascii=st.booleans())


def json_objects(keys, values):
    member = st.tuples(
        spaces, json_strings(keys), spaces, st.just(":"), spaces, values, spaces
    ).map("".join)
    return st.tuples(
        spaces,
        st.lists(member, max_size=4).map(lambda members: "{" + ",".join(members) + "}"),
        spaces,
    ).map("".join)


def maybe_corrupted(texts):
    fragments = st.sampled_from(
        ['"', "\\", "}", "]", ",", "0", " x", "'", "\x00", ",1", ""]
    )

    def corrupt(text: str, from_end: int, fragment: str, skip: int) -> str:
        return (
            text[: -from_end or None]
            + fragment
            + (text[-from_end:][skip:] if from_end else "")
        )

    return st.one_of(
        texts,
        texts,
        st.builds(corrupt, texts, st.integers(0, 30), fragments, st.integers(0, 1)),
    )


words = st.sampled_from(
    ["Healthy", "Degraded", "Missing", "healthy", "1", "{}", "", 'É\n"', "end"]
)
scalars = st.one_of(
    json_strings(words),
    json_strings(words),
    st.sampled_from(["null", "true", "17", "-1.50e3", "[]", '[{"a":[null]}]']),
)
path_keys = st.sampled_from(["status", "status", "health", "health", "Status", "other"])
documents = json_objects(
    path_keys,
    scalars | json_objects(path_keys, scalars | json_objects(path_keys, scalars)),
)


def draw_examples(strategy, count: int = 1200) -> list[str]:
    """Draw all examples up front so that Spark can evaluate them in a single job."""
    examples = []

    @settings(
        max_examples=count,
        database=None,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(strategy)
    def draw(text):
        examples.append(text)

    draw()
    return [
        text
        for text in examples
        if "\\ud" not in text.lower() or _has_no_lone_surrogates(text)
    ]


def _has_no_lone_surrogates(text: str) -> bool:
    value = parse(text, list)
    return value is INVALID or not any(
        0xD800 <= ord(c) <= 0xDFFF for c in json.dumps(value, ensure_ascii=False)
    )


def parse(text: str | None, pairs_hook=dict):
    try:
        return json.loads(
            text, parse_constant=lambda _: json.loads(""), object_pairs_hook=pairs_hook
        )
    except (TypeError, ValueError):
        return INVALID


def parse_flat_pairs(text: str | None, *value_types: type) -> tuple | None:
    pairs = parse(text, tuple)
    return (
        pairs
        if isinstance(pairs, tuple)
        and all(type(value) in value_types for _, value in pairs)
        else None
    )


def evaluate(spark, values: list, column) -> list:
    sql_type = {str: "STRING", int: "BIGINT", datetime: "TIMESTAMP_NTZ"}[
        type(next(v for v in values if v is not None))
    ]
    table = pa.table({"place": range(len(values)), "value": values})
    df = spark.createDataFrame(table, f"place BIGINT, value {sql_type}").repartition(4)
    return (
        df.select("place", column.alias("result"))
        .toArrow()
        .sort_by("place")["result"]
        .to_pylist()
    )


def assert_matches_reference(spark, texts: list, column, reference) -> None:
    for text, result in zip(texts, evaluate(spark, texts, column), strict=True):
        assert result == reference(text), repr(text)


def reference_root_problem(text: str | None) -> str | None:
    root = parse(text)
    return (
        "invalid_json"
        if root is INVALID
        else None if isinstance(root, dict) else "not_object"
    )


@pytest.fixture(scope="module")
def breakdowns() -> list:
    extremes = ['{"least":5e-324,"most":1.7976931348623157e308,"É":50.0}']
    return (
        EDGE_CASE_TEXTS
        + EDGE_CASE_BREAKDOWNS
        + extremes
        + draw_examples(maybe_corrupted(json_objects(names, numbers)))
    )


@pytest.fixture(scope="module")
def bodies() -> list:
    nested = json_objects(
        st.just("status"),
        json_objects(st.just("health"), json_objects(path_keys, scalars)),
    )
    return (
        EDGE_CASE_TEXTS
        + EDGE_CASE_DOCUMENTS
        + draw_examples(maybe_corrupted(documents | nested), 800)
    )


def test_normalise_breakdown_returns_canonical_json(spark, breakdowns):
    def reference(text):
        pairs = parse_flat_pairs(text, int, float)
        entries = (
            f"{json.dumps(name)}:{json.dumps(share)}"
            for name, share in dict(pairs or ()).items()
        )
        return ("{" + ",".join(entries) + "}").lower() if pairs else None

    assert_matches_reference(
        spark, breakdowns, languages.normalise_breakdown("value"), reference
    )


def test_ranked_shares_lowercases_names_and_breaks_ties_by_name(spark, breakdowns):
    def reference(text):
        shares = {
            name.lower(): float(share)
            for name, share in parse_flat_pairs(text, int, float) or ()
        }
        return [
            {"language": name, "share": shares[name]}
            for name in sorted(shares, key=lambda n: (-shares[n], n))
        ] or None

    assert_matches_reference(
        spark, breakdowns, languages.ranked_shares("value"), reference
    )


def test_language_quarantine_reason_matches_reference(spark, breakdowns):
    def reference(text):
        return reference_root_problem(text) or (
            "wrong_shape" if parse_flat_pairs(text, int, float) is None else None
        )

    assert_matches_reference(
        spark, breakdowns, languages.quarantine_reason("200", "value"), reference
    )


def test_parse_health_response_matches_reference(spark, bodies):
    def reference(text):
        problem = reference_root_problem(text)
        node = parse(text)
        for key in ("status", "health"):
            if not problem:
                node = node[key] if key in node else {}
                problem = None if isinstance(node, dict) else "wrong_shape"
        reported = (
            None
            if problem or not isinstance(node.get("status"), str)
            else node["status"]
        )
        health_by_status = {
            "Healthy": "healthy",
            "Degraded": "degraded",
            "Missing": "degraded",
        }
        return {
            "health": health_by_status.get(reported, "unknown"),
            "reported": reported,
            "problem": problem,
        }

    assert_matches_reference(
        spark, bodies, health.parse_health_response("200", "value"), reference
    )


def reference_paths(node, path: str):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    members = (
        [(f"{path}.{key}", value) for key, value in node.items()]
        if isinstance(node, dict)
        else []
    )
    for child_path, value in (
        [(f"{path}[]", value) for value in node] if isinstance(node, list) else members
    ):
        yield child_path, json_types.get(type(value), "null")
        yield from reference_paths(value, child_path)


def test_rejects_json_injection_in_response_body(spark):
    valid_body = document("Healthy")
    texts = [
        f'{valid_body}],"items":[{valid_body}',
        f'{valid_body},{{"end":1}}]}}',
        f'{valid_body},"end"]',
    ]
    assert {
        result["problem"]
        for result in evaluate(
            spark, texts, health.parse_health_response("200", "value")
        )
    } == {"invalid_json"}


def test_json_validation_is_independent_of_nesting_depth(spark, bodies):
    def nest(text: str, levels: int = 550) -> str:
        return (
            '{"deep":'
            + '[1, {"]":' * levels
            + text
            + "} ]" * levels
            + f",{document('Healthy')[1:]}"
        )

    inner_texts = [text for text in bodies[:160] if text is not None]
    malformed = [
        nest("1") + "]",
        nest("1") + "{}",
        nest("1")[:-1],
        nest("[}"),
        nest("1[]"),
        "x" + nest("1"),
    ]
    texts = [
        *map(nest, inner_texts),
        nest("1", 10_000),
        "[" * 1100 + "]" * 1100,
        *malformed,
    ]
    actual = [
        result["problem"] or result["reported"]
        for result in evaluate(
            spark, texts, health.parse_health_response("200", "value")
        )
    ]
    expected = [
        "invalid_json" if parse(nest(text, 1)) is INVALID else "Healthy"
        for text in inner_texts
    ]
    assert actual == [
        *expected,
        "Healthy",
        "not_object",
        *["invalid_json"] * len(malformed),
    ]


def test_status_json_must_be_object_with_string_values(spark):
    texts = (
        EDGE_CASE_TEXTS
        + EDGE_CASE_STATUSES
        + draw_examples(
            maybe_corrupted(json_objects(st.sampled_from(["prod", "Prod"]), scalars)),
            500,
        )
    )
    assert_matches_reference(
        spark,
        texts,
        health.is_status_json("value"),
        lambda text: parse_flat_pairs(text, str) is not None,
    )
    assert_matches_reference(
        spark,
        texts,
        health.get_stored_health("value", "'prod'"),
        lambda text: dict(parse_flat_pairs(text, str) or ()).get("prod"),
    )


def test_parses_large_json_without_truncation(spark):
    breakdown = json.dumps({f"L{i}\n" * 3: i for i in range(2_000)})
    assert (
        len(evaluate(spark, [breakdown], languages.ranked_shares("value"))[0]) == 2_000
    )
    padded = json.dumps(
        {"notes": ['a"b' * 50_000] * 3, **json.loads(document("healthy"))}
    )
    assert evaluate(
        spark,
        [padded, padded + "}"],
        health.parse_health_response("200", "value")["reported"],
    ) == ["healthy", None]


def test_parses_only_http_200_responses(spark):
    codes = [200, 201, 204, 404, None]
    results = evaluate(
        spark, codes, health.parse_health_response("value", f"'{document('Healthy')}'")
    )
    assert [result["health"] for result in results] == ["healthy"] + ["unknown"] * 4
    assert [result["problem"] for result in results] == [None] * 4 + ["no_answer"]
    assert (
        evaluate(spark, codes, languages.is_usable_response("value", """'{"Go":1}'"""))
        == [True] + [False] * 4
    )


def test_classify_health_is_case_sensitive(spark):
    reported = [
        "Healthy",
        "Suspended",
        "Progressing",
        "Missing",
        "Degraded",
        "healthy",
        "Unknown",
        "Healthy ",
        None,
    ]
    assert (
        evaluate(spark, reported, health.classify_health("value"))
        == ["healthy"] + ["degraded"] * 4 + ["unknown"] * 4
    )


def test_status_json_keeps_environment_order_and_case_variants(spark):
    env_names = ["prod", "dev", "DEV", None, 'É"', "prod"]
    environments_df = spark.createDataFrame(
        enumerate(env_names), "env_pos INT, environment STRING"
    )
    health_df = spark.sql(
        "SELECT map('DEV', 'degraded', 'prod', 'healthy', 'other', 'healthy') AS healths"
    )
    expected = (
        '{"prod":"healthy","dev":"unknown","dev":"degraded","\\u00c9\\"":"unknown"}'
    )
    assert (
        Environments.of(environments_df).with_status(health_df).first().status
        == expected
    )


def test_supports_large_number_of_environments(spark):
    environments = Environments.of(
        spark.range(12_000).selectExpr(
            "-id AS env_pos", "concat('e', id) AS environment"
        )
    )
    health_df = spark.sql("SELECT map('e0', 'healthy') AS healths")
    assert environments.each(health_df).count() == 12_000
    assert list(json.loads(environments.with_status(health_df).first().status).items())[
        11_998:
    ] == [
        ("e1", "unknown"),
        ("e0", "healthy"),
    ]


def test_time_functions_ignore_session_time_zone(strained):
    timestamps = [
        datetime(2024, 3, 10, 2, 37, 5, 120000),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 11, 3, 1, 30, 0, 1),
    ]
    assert evaluate(strained, timestamps, times.format_iso("value")) == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate(strained, timestamps, times.format_run_timestamp("value")) == [
        f"{ts:%Y%m%d%H%M%S}" for ts in timestamps
    ]
    assert evaluate(strained, timestamps, times.floor_to_minutes("value", 15))[:2] == [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 45),
    ]
    assert evaluate(strained, timestamps, times.epoch_micros("value"))[:2] == [
        1_710_038_225_120_000,
        -1_000_000,
    ]


def test_parse_iso_accepts_only_complete_valid_timestamps(spark):
    texts = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.1234567",
        "2024-02-30T00:00:00",
        "2024-03-10",
        "2024-03-10T02:30:00\n",
    ]
    expected = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        None,
        None,
        None,
    ]
    assert evaluate(spark, texts, times.parse_iso("value")) == expected


def test_fill_template_inserts_values_verbatim(spark):
    url = fill_template("g%2F{name}/{{x}}/{name}", {"name": "value"})
    assert evaluate(spark, ["a b", "{name}%s"], url) == [
        "g%2Fa b/{x}/a b",
        "g%2F{name}%s/{x}/{name}%s",
    ]


@pytest.mark.parametrize(
    "template", ["{other}", "{}", "{name!r}", "{name:>9}", "{name"]
)
def test_fill_template_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError):
        fill_template(template, {"name": "value"})


def test_record_ids_are_deterministic_uuids_per_run_and_service(spark):
    def generate_ids(run_timestamp: str) -> list[str]:
        return evaluate(
            spark,
            list(range(200)),
            record_id(f"TIMESTAMP_NTZ'{run_timestamp}'", "value"),
        )

    first_run_ids = generate_ids("2024-03-09 01:00:00")
    assert first_run_ids == generate_ids("2024-03-09 01:00:00")
    assert len({*first_run_ids, *generate_ids("2024-03-09 01:00:00.5")}) == 400
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 3
        for text in first_run_ids
    )
