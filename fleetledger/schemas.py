"""Input table schemas and join keys.

In ``services`` the columns ``application`` and ``service_type`` hold ids. Everywhere else they hold labels, and the
ids are called ``application_id`` and ``service_type_id``.
"""

APPLICATIONS = "id BIGINT, application STRING"
SERVICE_TYPES = "id BIGINT, service_type STRING"
ENVIRONMENTS = "env_pos BIGINT, environment STRING"
SERVICES = "id BIGINT, application BIGINT, service_name STRING, service_type BIGINT, languages STRING, status STRING"
STATUS_HISTORY = (
    "id STRING, service_id BIGINT, status STRING, date_created TIMESTAMP_NTZ"
)
STAGED_STATUSES = (
    "id STRING, application_id BIGINT, service_id BIGINT, service_name STRING, service_type STRING, "
    "service_type_id BIGINT, status STRING, date_created STRING, run_stamp STRING, chunk_id INT"
)
STAGED_LANGUAGES = (
    "application STRING, application_id BIGINT, service_name STRING, service_type STRING, service_type_id BIGINT, "
    "languages STRING, run_stamp STRING, chunk_id INT"
)
LANGUAGE_RESPONSES = (
    "response_id BIGINT, run_at TIMESTAMP_NTZ, application STRING, service_type STRING, service_name STRING, "
    "status_code INT, body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)
HEALTH_RESPONSES = (
    "response_id BIGINT, run_at TIMESTAMP_NTZ, service_type STRING, service_name STRING, environment STRING, "
    "cluster STRING, status_code INT, body STRING, error STRING, fetched_at TIMESTAMP_NTZ"
)
ROLLOUTS = (
    "rollout_id BIGINT, service_type STRING, service_name STRING, environment STRING, revision STRING, "
    "rolled_out_at TIMESTAMP_NTZ"
)

TABLES = {
    "applications": APPLICATIONS,
    "service_types": SERVICE_TYPES,
    "environments": ENVIRONMENTS,
    "services": SERVICES,
    "status_history": STATUS_HISTORY,
    "staged_statuses": STAGED_STATUSES,
    "staged_languages": STAGED_LANGUAGES,
    "language_responses": LANGUAGE_RESPONSES,
    "health_responses": HEALTH_RESPONSES,
    "rollouts": ROLLOUTS,
}

# Identifies the repository in a language request.
REPOSITORY_KEY = ["application", "service_type", "service_name"]
# Identifies a health request's target. It omits the application, so services in different applications can share one.
TARGET_KEY = ["service_type", "service_name"]
DEPLOYMENT_KEY = [*TARGET_KEY, "environment"]
HEALTH_REQUEST_KEY = [*DEPLOYMENT_KEY, "cluster"]
# Join key between a record and the services it updates. Multiple services can share it.
UPDATE_KEY = ["application_id", "service_name", "service_type_id"]
# Sort order for responses to the same request, oldest first.
RESPONSE_ORDER = ["fetched_at", "response_id"]
