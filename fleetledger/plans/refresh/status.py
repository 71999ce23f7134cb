"""Hourly job that updates each catalog service's health in every environment and appends it to the history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from fleetledger.functions.evaluation import expand_struct_once
from fleetledger.functions.health import parse_health_response
from fleetledger.functions.identifiers import record_id
from fleetledger.functions.times import format_iso, time_literal
from fleetledger.operators.keyed import lookup_join
from fleetledger.plans.catalog.environments import Environments
from fleetledger.plans.catalog.services import build_catalog
from fleetledger.plans.refresh.answers import Answers, LoggedAnswers
from fleetledger.plans.refresh.runs import RunReport, Run
from fleetledger.plans.refresh.stores import FileStore, Store
from fleetledger.plans.refresh.updates import with_history_counts
from fleetledger.schemas import HEALTH_REQUEST_KEY, TARGET_KEY
from fleetledger.session import run_concurrently
from fleetledger.sources.scratch import resolve_work_dir
from fleetledger.sources.snapshots import current_time

JOB = "status"
DEFAULT_CLUSTER = "drc"
RECORD_COLUMNS = [
    "id",
    "application_id",
    "service_id",
    "service_name",
    "service_type",
    "service_type_id",
    "status",
    "date_created",
]


def build_health_requests(
    catalog: DataFrame, environments: Environments, cluster: str = DEFAULT_CLUSTER
) -> DataFrame:
    """Build a run's distinct requests. Services with the same type and name share one request per environment."""
    return environments.each(catalog.select(*TARGET_KEY).distinct()).withColumn(
        "cluster", lit(cluster)
    )


def with_health(responses: DataFrame) -> DataFrame:
    """Parse the responses, adding the ``health``, ``reported`` and ``problem`` columns."""
    return responses.select("*", expand_struct_once(parse_health_response()))


def aggregate_environment_health(
    responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate by key into a ``healths`` map and the latest ``fetched_at``. Expects one row per key and environment."""
    return responses.groupBy(*keys).agg(
        expr("map_from_entries(collect_list(struct(environment, health))) AS healths"),
        expr("max(fetched_at) AS fetched_at"),
    )


def build_records(
    catalog: DataFrame,
    responses: DataFrame,
    keys: Sequence[str],
    environments: Environments,
    fallback_time: Column,
) -> DataFrame:
    """Join responses on ``keys`` to build a status record per catalog row, keeping the required ``run_at`` column."""
    joined = lookup_join(
        catalog, aggregate_environment_health(responses, keys), keys, "left"
    )
    timestamped = joined.withColumn(
        "observed_at", coalesce("fetched_at", fallback_time)
    )
    derived_columns = {
        "id": record_id("run_at", "service_id"),
        "date_created": format_iso("observed_at"),
    }
    return (
        environments.with_status(timestamped)
        .withColumns(derived_columns)
        .select("run_at", *RECORD_COLUMNS)
    )


def stage_environments(store: Store, run: Run) -> Environments:
    """Stage and return the run's environments. Raises ``ValueError`` if there are none."""
    snapshot = run.stage(
        "environments", Environments.of(store.read("environments")).places
    )
    if not snapshot.row_count:
        raise ValueError(
            "the environments table names no environment, so there is no status to work out"
        )
    return Environments(snapshot.read())


def refresh_statuses(
    store: Store, response_source: Answers, run: Run, cluster: str = DEFAULT_CLUSTER
) -> RunReport:
    """Run the job once, writing its inputs, ``records``, ``failures`` and ``quarantine`` to the staging directory.

    A failed request sets that environment's health to ``unknown``. Services are committed before the history, both
    from the same staged records. Restarting a run does not duplicate history rows.
    """
    with store.only_run_of(JOB):
        snapshot, environments = run_concurrently(
            store.spark,
            lambda: run.stage("catalog", build_catalog(store.read)),
            lambda: stage_environments(store, run),
        )
        catalog = snapshot.read()
        responses = response_source.answer(
            build_health_requests(catalog, environments, cluster), run
        )
        parsed = with_health(responses)

        run_catalog = catalog.withColumn("run_at", time_literal(run.started_at))
        statuses = build_records(
            run_catalog,
            parsed,
            TARGET_KEY,
            environments,
            time_literal(response_source.asked_at(run)),
        )
        failed = responses.filter("status_code <> 200").select(
            *HEALTH_REQUEST_KEY, "status_code", "fetched_at"
        )
        records, counts = run.stage_outcome(
            responses,
            records=statuses.drop("run_at"),
            failures=lookup_join(catalog, failed, TARGET_KEY),
            quarantine=parsed.filter(
                "fetched_at IS NOT NULL AND problem IS NOT NULL"
            ).drop("health", "reported"),
        )
        run_records = records.read().withColumn("run_stamp", lit(run.stamp))
        changed = store.update_services(run_records, "status")
        added = store.append_run(run_records, run.stamp)
    return RunReport(
        JOB,
        snapshot.row_count,
        **counts,
        records=records.row_count,
        changed_services=changed,
        history_rows_added=added,
    )


def deployment_status_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_at: datetime | None = None,
    strict: bool = False,
    cluster: str = DEFAULT_CLUSTER,
) -> DataFrame:
    """Refresh from the response log and return each service's status, new history timestamp and history row count."""
    store = FileStore(spark, data_dir, resolve_work_dir(spark, out_dir))
    run = Run(f"{store.out_dir}/staging/{JOB}", run_at or current_time(), strict)
    refresh_statuses(store, LoggedAnswers(store.read("health_responses")), run, cluster)
    date_created_expr = (
        f"max(IF(run_stamp = '{run.stamp}', date_created, NULL)) AS date_created"
    )
    summary = with_history_counts(
        store.read("services"), store.read("status_history"), date_created_expr
    )
    return summary.select("service_id", "status", "date_created", "history_rows")
