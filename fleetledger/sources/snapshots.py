"""Run-stamped snapshots that persist intermediate data between the steps of a job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger.sources.files import Folder, unique_name
from fleetledger.sources.scratch import observe_metrics

STAMP_FORMAT = "%Y%m%d%H%M%S"


def current_time() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def format_run_stamp(run_at: datetime) -> str:
    """Format a run time as the 14-digit timestamp (``yyyyMMddHHmmss``) that identifies the run."""
    return run_at.strftime(STAMP_FORMAT)


@dataclass(frozen=True)
class Snapshot:
    """A full copy of a dataset for one run, stored as uncompressed Parquet under ``path``."""

    spark: SparkSession
    path: str
    schema: StructType
    run_stamp: str
    row_count: int
    settings: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read the snapshot with its original schema, even if it is empty."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )


_MANIFEST_FILE = "_snapshot.json"


def _run_folder(
    spark: SparkSession, root: str, dataset: str, run_at: datetime
) -> Folder:
    return Folder(spark, f"{root}/{dataset}/run_stamp={format_run_stamp(run_at)}")


def find_snapshot(
    spark: SparkSession, root: str, dataset: str, run_at: datetime
) -> Snapshot | None:
    """Return the run's snapshot of the dataset, or None if it is missing or incomplete."""
    folder = _run_folder(spark, root, dataset, run_at)
    if not folder.has(_MANIFEST_FILE):
        return None
    manifest = folder.read_json(_MANIFEST_FILE)
    schema = StructType.fromJson(manifest["schema"])
    path = f"{folder.path}/{manifest['data']}"
    return Snapshot(
        spark,
        path,
        schema,
        format_run_stamp(run_at),
        manifest["row_count"],
        manifest["settings"],
    )


def new_run_time(spark: SparkSession, root: str, dataset: str) -> datetime:
    """Return a timestamp for a new run: the current time, or the next second with no snapshot of the dataset."""
    run_at = current_time()
    while _run_folder(spark, root, dataset, run_at).has(_MANIFEST_FILE):
        run_at += timedelta(seconds=1)
    return run_at


def stage_snapshot(
    df: DataFrame,
    root: str,
    dataset: str,
    run_at: datetime | None,
    partition_by: str | None = None,
    **settings: Any,
) -> Snapshot:
    """Write ``df`` under ``<root>/<dataset>/run_stamp=<stamp>``, with a manifest of its schema and row count.

    Starts a new run if ``run_at`` is None. The write is idempotent per run and dataset: an existing snapshot is
    returned unchanged, so a restarted run reuses the data it already staged. Raises ValueError if that snapshot has
    different ``settings``. Output from incomplete attempts is ignored, and other runs' snapshots are never modified.
    """
    spark = df.sparkSession
    run_at = run_at or new_run_time(spark, root, dataset)
    if existing := find_snapshot(spark, root, dataset, run_at):
        if existing.settings != settings:
            raise ValueError(
                f"run {existing.run_stamp} staged {dataset} with {existing.settings}, not with {settings}"
            )
        return existing
    folder = _run_folder(spark, root, dataset, run_at)
    attempt_dir = f"attempt={unique_name()}"
    observed_df, observation = observe_metrics(df, row_count="count(1)")
    observed_df.write.parquet(
        f"{folder.path}/{attempt_dir}",
        partitionBy=partition_by,
        compression="uncompressed",
    )
    row_count = observation.get["row_count"]
    manifest = {
        "data": attempt_dir,
        "row_count": row_count,
        "schema": df.schema.jsonValue(),
        "settings": settings,
    }
    folder.create_json(_MANIFEST_FILE, manifest)
    return Snapshot(
        spark,
        f"{folder.path}/{attempt_dir}",
        df.schema,
        format_run_stamp(run_at),
        row_count,
        settings,
    )
