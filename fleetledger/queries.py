"""Registry of jobs and reports by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetledger.plans.catalog import services
from fleetledger.plans.polling import payloads
from fleetledger.plans.refresh import stages, status

Query = Callable[..., DataFrame]

TOPICS: dict[str, list[Query]] = {
    "Single stages of a refresh": [
        stages.full_join_applications,
        stages.full_join_service_types,
        stages.complete_services_filter,
        stages.catalog_projection,
        stages.environment_list,
        stages.extracted_row_count,
        stages.sort_by_application_name,
        stages.sort_by_application_service_id,
        stages.contiguous_chunk_split,
        stages.row_slice,
        stages.union_chunk_results,
        stages.service_environment_grid,
        stages.language_request_urls,
        stages.health_request_urls,
        stages.response_outcome_split,
        stages.parse_json_payload,
        stages.nonempty_payload_filter,
        stages.compact_lower_json,
        stages.language_lookup_join,
        stages.language_records,
        stages.health_path_extract,
        stages.health_classification,
        stages.health_lookup_join,
        stages.status_map_agg,
        stages.observation_timestamp,
        stages.history_row_id,
        stages.status_records,
        stages.run_stamp,
        stages.parquet_snapshot_sink,
        stages.parquet_scan,
        stages.update_service_languages,
        stages.update_service_status,
        stages.append_status_history,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}
