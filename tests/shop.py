"""A hand-written catalog of eight services, with one API response for each case a refresh must distinguish."""

from __future__ import annotations

from tests.tables import at, document

OLD_LANGUAGES = '{"cobol":100.0}'
OLD_STATUS = '{"old":"healthy"}'


def _to_response_log(*responses: tuple) -> list[tuple]:
    return [
        (response_id, at(1), *response, None, at(1, response_id))
        for response_id, response in enumerate(responses, 1)
    ]


SHOP_TABLES = {
    "applications": [(1, "shop"), (2, "bank"), (3, None), (4, "idle")],
    "service_types": [(10, "backend"), (20, "frontend"), (30, None), (40, "cron")],
    "environments": [(0, "dev"), (1, "Prod")],
    "services": [
        (*service, OLD_LANGUAGES, OLD_STATUS)
        for service in [
            (1, 1, "web", 20),
            (2, 1, "api", 10),
            (3, 2, "api", 10),
            (4, 1, "api", 10),
            (5, 1, None, 10),
            (6, 9, "lost", 10),
            (7, 3, "anon", 10),
            (8, 1, "odd", 30),
        ]
    ],
    "language_responses": _to_response_log(
        ("shop", "backend", "api", 200, '{"Python": 80.5, "C++": 19.5}'),
        ("bank", "backend", "api", 404, '{"message":"not found"}'),
        ("shop", "frontend", "web", 200, "{}"),
    ),
    "health_responses": _to_response_log(
        ("backend", "api", "dev", "drc", 200, document("Healthy")),
        ("backend", "api", "Prod", "drc", 200, document("Progressing")),
        ("frontend", "web", "dev", "drc", 200, "{}"),
        ("frontend", "web", "Prod", "drc", 503, "unavailable"),
    ),
}

# Each service's id, languages and status after both jobs.
EXPECTED_SERVICES = [
    (1, OLD_LANGUAGES, '{"dev":"unknown","prod":"unknown"}'),
    (2, '{"python":80.5,"c++":19.5}', '{"dev":"healthy","prod":"degraded"}'),
    (3, OLD_LANGUAGES, '{"dev":"healthy","prod":"degraded"}'),
    (4, '{"python":80.5,"c++":19.5}', '{"dev":"healthy","prod":"degraded"}'),
    *((service_id, OLD_LANGUAGES, OLD_STATUS) for service_id in (5, 6, 7, 8)),
]
EXPECTED_REPORTS = [("languages", 4, 3, 1, 2, 2, 0), ("status", 4, 4, 1, 4, 4, 4)]
