"""Test each report against hand-computed results on small datasets, focusing on edge cases."""

from __future__ import annotations

import json
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest
from fleetledger.queries import QUERIES
from tests.tables import at, document, collect_sorted_rows, write_tables

HOUR = 3_600
FIRST_DAY = date(2024, 3, 9)
SECOND_DAY = date(2024, 3, 10)
HEALTHY = '{"prod":"healthy"}'
DEGRADED = '{"prod":"degraded"}'
API, WEB = ("backend", "api"), ("frontend", "web")


def polls(
    service_id: int, prod: str, start: float = 0, step: float = 1, **other_envs: str
) -> list[tuple]:
    """Build one status history row per code: h (healthy), d (degraded) or u (unknown). A hyphen is a missed poll."""
    status_by_code = {"h": "healthy", "d": "degraded", "u": "unknown"}
    codes_by_env = {"prod": prod} | other_envs
    rows = []
    for index in (index for index, code in enumerate(prod) if code != "-"):
        status = json.dumps(
            {env: status_by_code[codes[index]] for env, codes in codes_by_env.items()},
            separators=(",", ":"),
        )
        rows.append(
            (
                f"{service_id}@{start + index * step}",
                service_id,
                status,
                at(start + index * step),
            )
        )
    return rows


def services(
    languages: tuple = (None,) * 3, statuses: tuple = (None,) * 3
) -> list[tuple]:
    keys = [(1, 1, "api", 1), (2, 1, "web", 2), (3, 2, "api", 1)]
    return [
        (*key, *json_values) for key, *json_values in zip(keys, languages, statuses)
    ]


def history(*series: list[tuple]) -> dict:
    return {"status_history": [row for rows in series for row in rows]}


def make_status_record(
    record_id: str,
    service_id: int,
    service_name: str,
    run_stamp: str = "20240309010000",
) -> tuple:
    return (
        record_id,
        1,
        service_id,
        service_name,
        "backend",
        1,
        DEGRADED,
        "2024-03-09T01:00:00",
        run_stamp,
        0,
    )


def make_detailed_response(
    response_id: int,
    target: tuple,
    sync_status: str,
    health_status: str,
    job_status: str,
) -> tuple:
    resources = [{"kind": "Job", "health": {"status": job_status}}, {}]
    body = json.dumps(
        {
            "status": {
                "sync": {"status": sync_status},
                "health": {"status": health_status},
                "resources": resources,
            }
        }
    )
    return (
        response_id,
        at(response_id % 2),
        *target,
        "prod",
        "drc",
        200,
        body,
        None,
        at(response_id % 2),
    )


def make_rollouts(*events: tuple) -> dict:
    rows = [
        (rollout_id, *API, env, revision, at(hour))
        for rollout_id, (hour, env, revision) in enumerate(events)
    ]
    return {"rollouts": rows + rows[:2]}


CATALOG = {
    "applications": [(1, "shop"), (2, "bank")],
    "service_types": [(1, "backend"), (2, "frontend")],
    "environments": [(0, "prod")],
    "services": services(),
}
LANGUAGE_MIXES = {
    "services": services(
        ('{"Go":75,"C":25}', '{"go":25,"c":75}', '{"Go":100}'),
        (DEGRADED, HEALTHY, None),
    )
}
LANGUAGE_LOG = [
    (day, at(24 * day), "shop", *API, status_code, body, None, at(24 * day))
    for day, (status_code, body) in enumerate(
        [
            (200, '{"Go":60,"C":40}'),
            (500, None),
            (200, '{"Go": 60, "C": 40}'),
            (200, '{"C":80.50}'),
        ]
    )
]
HEALTH_LOG = {
    "health_responses": [
        (1, at(0), *API, "prod", "drc", 200, document("Healthy"), None, at(0, 1)),
        *[(2, at(0), *API, "prod", "drc", 503, None, None, at(0, 2))] * 2,
        (3, at(1), *API, "prod", "drc", 200, document("Degraded"), None, at(2)),
        (4, at(0), *WEB, "prod", "drc", None, None, "timed out", at(1, 1)),
        (5, at(1), "backend", "gone", "prod", "drc", 404, None, None, at(1, 5)),
    ]
}
DETAILED_RESPONSES = {
    "health_responses": [
        make_detailed_response(0, API, "Synced", "Degraded", "Degraded"),
        make_detailed_response(1, API, "OutOfSync", "Healthy", "Missing"),
        make_detailed_response(2, WEB, "OutOfSync", "Healthy", "Healthy"),
        make_detailed_response(3, WEB, "Synced", "Healthy", "Healthy"),
    ]
}
# Services 1 and 4 each have a Jaccard similarity of exactly 0.5 with 2 on failure onset hours. Service 3 is in another application.
JOINT_FAILURES = {"services": [*services(), (4, 1, "jobs", 1, None, None)]} | history(
    polls(1, "hdhdhd"),
    polls(2, "hdhdhdhdhdhd"),
    polls(3, "hdhdhd"),
    polls(4, "hhhhhhhdhdhd"),
)

# Maps each report name to its CATALOG table overrides and its expected rows, in sorted order.
CASES = {
    "payload_quarantine": (HEALTH_LOG, [("health", 4, at(0), "no_answer", None)]),
    "health_payload_profile": (
        HEALTH_LOG,
        [
            ("$.status", "object", 2, 2, at(0), at(1)),
            ("$.status.health", "object", 2, 2, at(0), at(1)),
            ("$.status.health.status", "string", 2, 2, at(0), at(1)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected reports concurrently, since one small query leaves most cores idle."""

    def run_report(name: str, input_dir) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(input_dir, **CATALOG | CASES[name][0]))
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
        for name in report_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    rows, (_, expected) = results[name].result(), CASES[name]
    assert [
        tuple(pytest.approx(value) if type(value) is float else value for value in row)
        for row in rows
    ] == expected
