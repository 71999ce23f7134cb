"""Shared refresh run state: start time, staging directory, error handling mode and run report."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetledger.session import run_concurrently
from fleetledger.sources.snapshots import (
    Snapshot,
    current_time,
    stage_snapshot,
    format_run_stamp,
)

_log = logging.getLogger(__name__)


class QuarantinedResponsesError(RuntimeError):
    """Raised when a strict run quarantines responses, before any table is modified."""


class RunReport(NamedTuple):
    """Summary metrics for a single job run."""

    job: str
    catalog_rows: int
    requests: int
    failed_requests: int
    records: int
    changed_services: int
    history_rows_added: int


@dataclass(frozen=True)
class Run:
    """A single job run. Rerunning with the same staging directory and start time resumes from its staged snapshots."""

    staging_dir: str
    started_at: datetime = field(default_factory=current_time)
    strict: bool = False

    @property
    def stamp(self) -> str:
        """The 14-digit timestamp that identifies the run."""
        return format_run_stamp(self.started_at)

    def stage(self, dataset: str, df: DataFrame) -> Snapshot:
        """Write ``df`` as this run's snapshot of the dataset, or reuse one completed by an earlier attempt."""
        snapshot = stage_snapshot(df, self.staging_dir, dataset, self.started_at)
        _log.info(
            "staged %d rows of %s at %s", snapshot.row_count, dataset, snapshot.path
        )
        return snapshot

    def stage_outcome(
        self,
        responses_df: DataFrame,
        records: DataFrame,
        failures: DataFrame,
        quarantine: DataFrame,
    ) -> tuple[Snapshot, dict[str, int]]:
        """Stage records, failures and quarantined responses; return the records snapshot and total/failed request counts.

        In strict mode, raise ``QuarantinedResponsesError`` if any response is quarantined.
        """
        counts_df = responses_df.selectExpr(
            "count(1) AS requests",
            "count_if(NOT status_code <=> 200) AS failed_requests",
        )
        records_snapshot, _, quarantine_snapshot, (counts_row,) = run_concurrently(
            records.sparkSession,
            lambda: self.stage("records", records),
            lambda: self.stage("failures", failures),
            lambda: self.stage("quarantine", quarantine),
            counts_df.collect,
        )
        if self.strict and quarantine_snapshot.row_count:
            raise QuarantinedResponsesError(
                f"{quarantine_snapshot.row_count} answers are unusable; see {quarantine_snapshot.path}"
            )
        return records_snapshot, counts_row.asDict()
