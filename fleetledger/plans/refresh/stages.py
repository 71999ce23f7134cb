"""Each stage of the two refresh jobs as a standalone query, for debugging unexpected results.

The queries use the same functions as the jobs, but read API responses from the response logs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, lit

from fleetledger.functions.languages import (
    is_usable_response,
    quarantine_reason,
    ranked_shares,
)
from fleetledger.functions.times import format_iso, format_run_timestamp
from fleetledger.operators.chunks import DEFAULT_WORKERS
from fleetledger.operators.keyed import get_latest_records
from fleetledger.operators.positions import get_page
from fleetledger.plans.catalog import exports
from fleetledger.plans.catalog.environments import Environments
from fleetledger.plans.catalog.services import (
    CATALOG_COLUMNS,
    IN_CATALOG,
    join_applications,
    read_labelled_services,
    service_catalog,
    rename_id_columns,
)
from fleetledger.plans.polling.logs import both_logs
from fleetledger.plans.refresh import languages, status
from fleetledger.plans.refresh.previews import health_cells, latest_health, polled
from fleetledger.plans.refresh.stores import FileStore
from fleetledger.plans.refresh.updates import apply_records
from fleetledger.schemas import (
    RESPONSE_ORDER,
    DEPLOYMENT_KEY,
    REPOSITORY_KEY,
    TARGET_KEY,
)
from fleetledger.sources.http import HEALTH_API, LANGUAGE_API
from fleetledger.sources.scratch import checkpoint, resolve_work_dir
from fleetledger.sources.snapshots import stage_snapshot
from fleetledger.sources.tables import read_table


def full_join_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join services to applications, keeping unmatched rows from both sides."""
    services_df = rename_id_columns(read_table(spark, data_dir, "services"))
    joined_df = join_applications(
        services_df, read_table(spark, data_dir, "applications"), "full"
    )
    return joined_df.select(
        "service_id", "service_name", "application_id", "application"
    )


def full_join_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join services to applications and service types, keeping unmatched rows from all three tables."""
    return read_labelled_services(spark, data_dir, "full").select(*CATALOG_COLUMNS)


def complete_services_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services that have a name and both labels, with their pre-refresh ``languages`` and ``status``."""
    return (
        read_labelled_services(spark, data_dir)
        .filter(IN_CATALOG)
        .select("service_id", *REPOSITORY_KEY, "languages", "status")
    )


def catalog_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog without ``service_id``, leaving only the columns that language records use."""
    return service_catalog(spark, data_dir).drop("service_id")


def environment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the environments as listed, including duplicates."""
    return read_table(spark, data_dir, "environments").select("environment")


def sort_by_application_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with row positions, ordered by application and service name."""
    return exports.by_name(service_catalog(spark, data_dir)).rows


def sort_by_application_service_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with row positions, ordered by application and service id."""
    return exports.by_service_id(service_catalog(spark, data_dir)).rows


def contiguous_chunk_split(
    spark: SparkSession, data_dir: str, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Return the position and application ranges of each worker's chunk of the name-ordered catalog."""
    chunks_df = exports.by_name(service_catalog(spark, data_dir)).chunks(workers)
    return chunks_df.groupBy("chunk_id").agg(
        expr("min(row_pos) AS first_pos"),
        expr("count(1) AS services"),
        expr("min(application) AS first_application"),
        expr("max(application) AS last_application"),
    )


def row_slice(
    spark: SparkSession, data_dir: str, start: int = 0, length: int = 100
) -> DataFrame:
    """Return one page of the catalog in name order."""
    return get_page(service_catalog(spark, data_dir), exports.NAME_ORDER, start, length)


def parquet_snapshot_sink(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write the language records to a run-stamped snapshot and read them back."""
    records_df = language_records(spark, data_dir)
    return stage_snapshot(
        records_df, resolve_work_dir(spark, out_dir), "language_records", run_at
    ).read()


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged status records of all runs and chunks, as the load step does."""
    return read_table(spark, data_dir, "staged_statuses")


def extracted_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all services and those included in a catalog extract."""
    return read_labelled_services(spark, data_dir).selectExpr(
        "count(1) AS services", f"count_if({IN_CATALOG}) AS extracted_rows"
    )


def union_chunk_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workers: int = DEFAULT_WORKERS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write the catalog to chunk directories and read them back as one DataFrame."""
    catalog_df = service_catalog(spark, data_dir)
    return exports.stage_chunks(
        catalog_df, resolve_work_dir(spark, out_dir), run_at, workers
    ).read()


def service_environment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross product of catalog services and distinct environments."""
    environments = Environments.read(spark, data_dir)
    return environments.each(service_catalog(spark, data_dir)).select(
        "service_id", *DEPLOYMENT_KEY
    )


def language_request_urls(
    spark: SparkSession, data_dir: str, template: str | None = None
) -> DataFrame:
    """Return the language API URL for each catalog service."""
    return service_catalog(spark, data_dir).select(
        "service_id", LANGUAGE_API.url(template).alias("url")
    )


def health_request_urls(
    spark: SparkSession,
    data_dir: str,
    template: str | None = None,
    cluster: str = status.DEFAULT_CLUSTER,
) -> DataFrame:
    """Return the health API URL for each catalog service and environment."""
    grid_df = service_environment_grid(spark, data_dir).withColumn(
        "cluster", lit(cluster)
    )
    return grid_df.select(
        "service_id", "environment", HEALTH_API.url(template).alias("url")
    )


def response_outcome_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct responses from both logs with a ``succeeded`` flag, which is true only for HTTP 200."""
    responses_df = (
        both_logs(spark, data_dir)
        .select("source", "response_id", "status_code")
        .distinct()
    )
    return responses_df.selectExpr("*", "status_code <=> 200 AS succeeded")


def run_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged run of both jobs, with the run stamp used in its directory names."""
    return (
        both_logs(spark, data_dir)
        .select("source", "run_at")
        .distinct()
        .withColumn("run_stamp", format_run_timestamp("run_at"))
    )


def _distinct_language_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "language_responses")
        .select("response_id", "status_code", "body")
        .distinct()
    )


def parse_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each successful language response into one row per language, or one row with its quarantine reason."""
    responses_df = _distinct_language_responses(spark, data_dir).filter(
        "status_code = 200"
    )
    validated_df = responses_df.withColumn("problem", quarantine_reason())
    return validated_df.select(
        "response_id", "problem", inline_outer(ranked_shares("body"))
    )


def nonempty_payload_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language responses that can be stored: successful, well-formed and non-empty."""
    return (
        _distinct_language_responses(spark, data_dir)
        .filter(is_usable_response())
        .drop("status_code")
    )


def compact_lower_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable language response in its storage format, compact lowercase JSON."""
    return languages.usable_breakdowns(
        _distinct_language_responses(spark, data_dir)
    ).drop("status_code")


def _catalog_with_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = get_latest_records(
        read_table(spark, data_dir, "language_responses"),
        REPOSITORY_KEY,
        RESPONSE_ORDER,
    )
    return languages.with_breakdowns(service_catalog(spark, data_dir), responses_df)


def language_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalog services to their latest language response, keeping those whose response is usable."""
    return _catalog_with_breakdowns(spark, data_dir).select(
        "service_id", "response_id", "fetched_at", "languages"
    )


def language_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a language refresh would load."""
    return _catalog_with_breakdowns(spark, data_dir).select(*languages.RECORD_COLUMNS)


def update_service_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each service's languages after a refresh, with a ``changed`` flag."""
    updated_df = apply_records(
        read_table(spark, data_dir, "services"),
        language_records(spark, data_dir),
        "languages",
    )
    return updated_df.select("id", "languages", "changed")


def _distinct_health_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = status.with_health(
        read_table(spark, data_dir, "health_responses").filter("status_code = 200")
    )
    return (
        responses_df.filter("problem IS NULL")
        .select("response_id", "reported", "health")
        .distinct()
    )


def health_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``status.health.status`` from each valid health payload, defaulting to ``Unknown``."""
    return _distinct_health_responses(spark, data_dir).selectExpr(
        "response_id", "nvl(reported, 'Unknown') AS reported"
    )


def health_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by the value the health API reported and the health state it maps to."""
    return (
        _distinct_health_responses(spark, data_dir)
        .groupBy("reported", "health")
        .agg(expr("count(1) AS responses"))
    )


def health_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog service and environment with the response that determines its health."""
    return health_cells(spark, data_dir).select(
        "service_id", "environment", "response_id", "health"
    )


def _latest_health_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Environments]:
    environments = Environments.read(spark, data_dir)
    responses_df = polled(
        read_table(spark, data_dir, "health_responses"),
        environments,
        status.DEFAULT_CLUSTER,
    )
    return latest_health(responses_df, DEPLOYMENT_KEY), environments


def status_map_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status JSON and latest response timestamp for each polled service type and name."""
    responses_df, environments = _latest_health_responses(spark, data_dir)
    return environments.with_status(
        status.aggregate_environment_health(responses_df, TARGET_KEY)
    ).select(*TARGET_KEY, "status", "fetched_at")


def observation_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response timestamp per run, service type and name, formatted as in a status record."""
    responses_df = read_table(spark, data_dir, "health_responses")
    latest_df = responses_df.groupBy("run_at", *TARGET_KEY).agg(
        expr("max(fetched_at) AS fetched_at")
    )
    return latest_df.withColumn("date_created", format_iso("fetched_at"))


def _stamped_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df, environments = _latest_health_responses(spark, data_dir)
    latest_run_at = (
        read_table(spark, data_dir, "health_responses").agg(F.max("run_at")).scalar()
    )
    catalog_df = service_catalog(spark, data_dir).withColumn("run_at", latest_run_at)
    records_df = status.build_records(
        catalog_df, responses_df, TARGET_KEY, environments, col("run_at")
    )
    return records_df.withColumn("run_stamp", format_run_timestamp("run_at"))


def status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a status refresh would load at the time of the latest logged run."""
    return _stamped_status_records(spark, data_dir).select(*status.RECORD_COLUMNS)


def history_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog service's history row id for the latest logged run."""
    return _stamped_status_records(spark, data_dir).select("run_at", "service_id", "id")


def update_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each service's status after a refresh, with a ``changed`` flag."""
    updated_df = apply_records(
        read_table(spark, data_dir, "services"),
        status_records(spark, data_dir),
        "status",
    )
    return updated_df.select("id", "status", "changed")


def append_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the latest logged run's new records to the status history and return the resulting table."""
    store = FileStore(spark, data_dir, resolve_work_dir(spark, out_dir))
    store.append_unseen(checkpoint(_stamped_status_records(spark, data_dir)))
    return store.read("status_history")
