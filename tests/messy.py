"""Generate small random tables rich in edge cases: ties, time boundaries, duplicates, skewed keys and unusual JSON.

All names and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
from random import Random

from tests.tables import at, document

NAMES = [
    "api",
    "api",
    "api",
    "Api ",
    "apj",
    "ap",
    "apis",
    "aapi",
    "pai",
    "x",
    "sync-x",
    "é",
    "😀",
    "",
    " ",
    "{env}",
    "o'k",
    None,
]
LANGUAGES = ["Go", "go", "C++", "Élision", "Vim Script", " R", "Shell", "C#"]
PERCENTAGES = [
    "50",
    "50.0",
    "50.00",
    "0",
    "0.0",
    "12.5",
    "80.50",
    "1e1",
    "0.00001",
    "100",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "{}",
    "{ }",
    "[]",
    "null",
    "7",
    '"x"',
    "{",
    "{'a':1}",
    '{"a":1,}',
    "{} {}",
    '{"a":NaN}',
    "<html>",
]
EDGE_CASE_BREAKDOWNS = [
    '{"Go":"most"}',
    '{"Go":null}',
    '{"Go":1,"C":[2]}',
    '{"Go":1} x',
    '{"\\u00c9lision":3,"a\\"b\\/":3}',
]
EDGE_CASE_STATUSES = [
    '{"prod":1}',
    '{"prod":"degraded","qa":null}',
    '{"prod":"healthy"} x',
    '{"pr\\u006fd" : "degraded"}',
]
EDGE_CASE_DOCUMENTS = [
    '{"status":null}',
    '{"status":""}',
    '{"status":{}}',
    '{"status":{"health":null}}',
    '{"status":{"health":["Healthy"]}}',
    '{"Status":{"health":{"status":"Healthy"}}}',
    '{"status":{"resources":[{"health":{"status":"Healthy"}},[1.5,true,null]]}}',
    '{"status":{"health":{"status":"Healthy"}},"status":"gone"}',
    '{"status":7,"status":{"health":{"status":"Healthy","status":"Missing"}}}',
    json.dumps({"status": json.dumps({"health": {"status": "Healthy"}})}),
    document("Healthy") + " x",
    f"[{document('Healthy')}]",
    *map(document, ["healthy", "1", 1, True, None, {"a": 1}, ""]),
]
HEALTH_VALUES = [
    "Healthy",
    "Healthy",
    "Healthy",
    "Suspended",
    "Progressing",
    "Missing",
    "Degraded",
    "Unknown",
]
STATUS_CODES = [200] * 14 + [None, 204, 401, 403, 404, 429, 500, 503, 599, 600]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, constrained only by each table's data contract."""
    rng = Random(seed)
    applications = list(
        enumerate(["shop", "bank", "shop", None, "", "Éa", "a/b", "idle"], 1)
    )
    service_types = list(
        enumerate(["backend", "data", "data-sync", "backend", None, "unused"], 1)
    )
    services = [
        (
            service_id,
            rng.choice([1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99, None]),
            rng.choice(NAMES),
            rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 5, 99, None]),
            _generate_breakdown(rng),
            _generate_status(rng, "healthy"),
        )
        for service_id in range(1, 61)
    ]
    history = _generate_history(rng)
    return {
        "applications": applications,
        "service_types": service_types,
        "environments": [
            (3, "prod"),
            (0, "dev"),
            (1, None),
            (2, "Staging"),
            (4, "dev"),
            (5, "DEV"),
        ],
        "services": services,
        "status_history": history,
        "staged_statuses": _generate_staged_statuses(rng, services, history),
        "staged_languages": _generate_staged_languages(rng, services),
        "language_responses": _generate_language_responses(rng),
        "health_responses": _generate_health_responses(rng),
        "rollouts": _generate_rollouts(rng),
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 20
    rng.shuffle(rows)
    return rows


def _generate_breakdown(rng: Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TEXTS + EDGE_CASE_BREAKDOWNS)
    if rng.random() < 0.3:
        return rng.choice(['{"Go":100.0}', '{ "GO": 100.00 }'])
    whitespace = rng.choice(["", " ", "\n\t"])
    names = rng.choices(LANGUAGES, k=rng.randint(1, 7))
    return (
        "{"
        + ",".join(
            f'{whitespace}"{name}":{whitespace}{rng.choice(PERCENTAGES)}'
            for name in names
        )
        + whitespace
        + "}"
    )


def _generate_status(rng: Random, prod_health: str) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_TEXTS + EDGE_CASE_STATUSES)
    names = rng.choices(
        ["staging", "staging", "dev", "Staging", "prod"], k=rng.randint(0, 3)
    )
    healths = rng.choices(
        ["healthy", "degraded", "unknown", "paused"], [5, 5, 1, 1], k=len(names)
    )
    return (
        "{"
        + ",".join(
            f'"{name}":"{health}"'
            for name, health in [*zip(names, healths), ("prod", prod_health)]
        )
        + "}"
    )


def _generate_history(rng: Random) -> list[tuple]:
    outages = [set(rng.sample(range(70), count)) for count in (6, 12, 30)]
    observations = [(1, rng.randrange(280) / 4) for _ in range(600)]
    observations += [
        (service_id, hour)
        for service_id in [None, 999, *range(2, 24)]
        for hour in range(70)
        if rng.random() < 0.85
    ]
    observations += rng.choices(observations, k=150) + [(2, 120), (3, 120.25), (24, 72)]
    rows = []
    for index, (service_id, hour) in enumerate(observations):
        is_degraded = (int(hour) in outages[(service_id or 0) % 3]) != (
            rng.random() < 0.01
        )
        status = _generate_status(rng, "degraded" if is_degraded else "healthy")
        rows.append(
            (
                f"{rng.getrandbits(16):04x}-{index}",
                service_id,
                status,
                at(hour, 0, rng.choice([0, 0, 0, 1])),
            )
        )
    cloned_rows = [
        (f"{row[0]}-{clone_id}", clone_id, *row[2:])
        for row in rows
        if row[1] == 4
        for clone_id in range(30, 42)
    ]
    return rng.sample(rows + cloned_rows, len(rows + cloned_rows))


def _sample_keys(rng: Random, services: list[tuple], count: int) -> list[tuple]:
    non_null_keys = [service[:4] for service in services if None not in service[:4]]
    return rng.choices(
        [*non_null_keys, (777, 1, "gone", 1), (5, 1, "api ", 1)], k=count
    )


def _generate_staged_statuses(
    rng: Random, services: list[tuple], history: list[tuple]
) -> list[tuple]:
    invalid_timestamps = [
        "",
        "2024-02-30T00:00:00",
        "2024-03-09 01:00:00",
        "2024-03-09T24:00:00",
        "2024-03-09T01:00:00Z",
        "2024-03-09",
    ]
    rows = []
    for index, (service_id, app_id, name, type_id) in enumerate(
        _sample_keys(rng, services, 150)
    ):
        created_at = at(
            rng.choice([26.5, 68, 69, 70, 120]), 0, rng.choice([0, 0, 120000])
        ).isoformat()
        created_at = (
            rng.choice(invalid_timestamps) if rng.random() < 0.1 else created_at
        )
        record_id = (
            history[index][0]
            if rng.random() < 0.15
            else f"{rng.getrandbits(16):04x}+{index}"
        )
        run = (f"20240312{rng.randrange(3):02}0000", rng.randrange(3))
        rows.append(
            (
                record_id,
                app_id,
                service_id,
                name,
                "any",
                type_id,
                _generate_status(rng, "degraded") or "",
                created_at,
                *run,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_staged_languages(rng: Random, services: list[tuple]) -> list[tuple]:
    rows = []
    for _, app_id, name, type_id in _sample_keys(rng, services, 100):
        run = (f"2024030{rng.randint(1, 2)}000000", rng.randrange(2))
        rows.append(
            ("any", app_id, name, "any", type_id, _generate_breakdown(rng) or "", *run)
        )
    return _with_duplicates(rng, rows)


def _generate_response(rng: Random, body: str | None, hour: float) -> tuple:
    status_code = rng.choice(STATUS_CODES)
    return (
        status_code,
        body,
        None if status_code else "timed out",
        at(hour, 0, rng.choice([0, 0, 0, 1])),
    )


def _generate_language_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(700), 700):
        repository = (
            rng.choice(["shop", "shop", "bank", "", "Éa"]),
            rng.choice(["backend", "data"]),
            rng.choice(NAMES[:-1]),
        )
        repository = ("shop", "backend", "api") if rng.random() < 0.33 else repository
        run_hour = 24 * rng.choice([-40, -9, 0, 1, 2, 3])
        rows.append(
            (
                response_id,
                at(run_hour),
                *repository,
                *_generate_response(
                    rng,
                    _generate_breakdown(rng),
                    run_hour + rng.choice([0, 1, 2.5, 24, 30]),
                ),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_document(rng: Random) -> str | None:
    if rng.random() < 0.35:
        return rng.choice(EDGE_CASE_TEXTS + EDGE_CASE_DOCUMENTS)
    kinds = rng.choices(["Job", "Service", None], k=rng.randrange(3))
    status = {
        "resources": [
            {"kind": kind, "health": {"status": rng.choice(HEALTH_VALUES)}}
            for kind in kinds
        ],
        "sync": {"status": rng.choice(["Synced", "OutOfSync", "Unknown"])},
        "health": {"status": rng.choice(HEALTH_VALUES)},
    }
    return json.dumps({"status": status})


def _generate_health_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(1500), 1500):
        target = rng.choice(["backend", "data", "data-sync"]), rng.choice(NAMES[:-2])
        target = ("backend", "api") if rng.random() < 0.33 else target
        location = rng.choice(
            ["prod", "prod", "dev", "Staging", "staging"]
        ), rng.choice(["drc"] * 5 + ["edge"])
        run_hour = rng.choice([23, 24, 26, 26.5])
        response = _generate_response(
            rng, _generate_document(rng), run_hour + rng.randint(-1, 12) / 12
        )
        rows.append((response_id, at(run_hour), *target, *location, *response))
    return _with_duplicates(rng, rows)


def _generate_rollouts(rng: Random) -> list[tuple]:
    rows = []
    for rollout_id in rng.sample(range(900), 900):
        target = rng.choice(["backend", "data", "data-sync"]), rng.choice(NAMES[:-1])
        target = ("backend", "api") if rng.random() < 0.33 else target
        environment = rng.choice(["prod", "prod", "PROD", "prod ", "Staging", "dev"])
        revision = rng.choice(
            [None, "", "V1", *(f"v{version}" for version in range(8))]
        )
        rows.append(
            (rollout_id, *target, environment, revision, at(rng.randrange(140) / 2))
        )
    return _with_duplicates(rng, rows)
