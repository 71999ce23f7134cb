"""Catalog storage backends: Parquet tables or a SQL database."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from fleetledger import schemas
from fleetledger.plans.refresh.updates import (
    SERVICE_KEY,
    VERSION_FIELDS,
    apply_records,
    to_history_rows,
    get_new_history_rows,
    version_type,
)
from fleetledger.session import run_concurrently
from fleetledger.sources.files import fingerprint_paths
from fleetledger.sources.jdbc import Database
from fleetledger.sources.locks import exclusive
from fleetledger.sources.published import WriterProgress, PublishedTable
from fleetledger.sources.scratch import observe_metrics
from fleetledger.sources.tables import register_source, read_table, table_folders

_SERVICES_SCHEMA = f"{schemas.SERVICES}, languages_version {version_type('languages')}, status_version {version_type('status')}"
_HISTORY_SCHEMA = f"{schemas.STATUS_HISTORY}, run_stamp STRING"
_TABLE_LOCK_TIMEOUT_SECONDS = 3_600


class Store(Protocol):
    """Interface to the tables a refresh reads and writes. Each write is atomic. Records include a ``run_stamp``."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a catalog table."""

    def only_run_of(self, job: str) -> AbstractContextManager[None]:
        """Return a job lock that raises ``LockHeldError`` if the job is already running on these tables."""

    def update_services(self, records: DataFrame, column: str) -> int:
        """Update ``column`` from the records and return the number of services whose value changed."""

    def append_run(self, records: DataFrame, run_stamp: str) -> int:
        """Idempotently append a run's status records to the history and return the number of rows added."""


class FileStore:
    """Store that reads tables from ``data_dir`` and publishes updated services and history under ``out_dir``.

    ``data_dir`` is the source of truth for which services exist and for their names and ids. A service's languages and
    status are stored here, each with a version, from the first commit that includes the service. The history starts
    from the data in ``data_dir``, read in place, and new rows include their run stamp. Reports can read ``out_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        register_source(spark, out_dir, data_dir)
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.services = PublishedTable(
            spark, f"{out_dir}/services", _SERVICES_SCHEMA, key=["id"]
        )
        self.history = PublishedTable(
            spark,
            f"{out_dir}/status_history",
            _HISTORY_SCHEMA,
            adopt=table_folders(spark, data_dir, "status_history"),
        )

    def read(self, name: str) -> DataFrame:
        if name == "services":
            return self._current_services(self._source_signature())
        return (
            self.history.read()
            if name == "status_history"
            else read_table(self.spark, self.data_dir, name)
        )

    def only_run_of(self, job: str) -> AbstractContextManager[None]:
        return exclusive(self.spark, f"{self.out_dir}/_locks/{job}")

    def update_services(
        self,
        records: DataFrame,
        column: str,
        progress: WriterProgress | None = None,
        partial: bool = False,
    ) -> int:
        """Update ``column``. For small batches, ``partial`` upserts only affected services unless the source changed."""
        with table_write_lock(self.services):
            if progress and self.services.has_reached(progress):
                return 0
            fingerprint = self._source_signature()
            if partial and self.services.notes().get("source") == fingerprint:
                candidates = self.services.read_near(
                    records.select(*schemas.UPDATE_KEY).toDF(*SERVICE_KEY)
                )
                rows, commit = (
                    apply_records(candidates, records, column).filter("applied"),
                    self.services.append,
                )
            else:
                rows, commit = (
                    apply_records(self._current_services(fingerprint), records, column),
                    self.services.replace,
                )
            rows, observation = observe_metrics(rows, services="count_if(changed)")
            commit(rows, progress, source=fingerprint)
        return observation.get["services"]

    def append_run(self, records: DataFrame, run_stamp: str) -> int:
        """Append a run. The table tracks its latest run, so only restarts and out-of-order runs scan the history."""
        progress = WriterProgress("refresh", int(run_stamp))
        with table_write_lock(self.history):
            if not self.history.has_reached(progress):
                return self._append(to_history_rows(records), progress)
        return self.append_unseen(records, only_run=run_stamp)

    def append_unseen(
        self,
        records: DataFrame,
        progress: WriterProgress | None = None,
        only_run: str | None = None,
    ) -> int:
        """Append valid records whose ids are not yet in the history and return the number of rows added.

        If duplicate ids can only come from one run, pass ``only_run`` to skip other runs using Parquet statistics.
        """
        with table_write_lock(self.history):
            history = self.history.read()
            existing = (
                history.filter(col("run_stamp") == only_run) if only_run else history
            )
            return self._append(get_new_history_rows(records, existing), progress)

    def load_status_batch(self, records: DataFrame, progress: WriterProgress) -> None:
        """Update the services and append new records to the history.

        Both writes run concurrently, but the history is committed only after the services.
        """
        with table_write_lock(self.history):
            _, commit_history = run_concurrently(
                self.spark,
                lambda: self.update_services(records, "status", progress, partial=True),
                lambda: self.history.prepare_append(
                    get_new_history_rows(records, self.history.read()), progress
                ),
            )
            commit_history()

    def _append(self, rows: DataFrame, progress: WriterProgress | None) -> int:
        if progress and self.history.has_reached(progress):
            return 0
        observed, observation = observe_metrics(rows, added="count(1)")
        self.history.append(observed, progress)
        return observation.get["added"]

    def _source_signature(self) -> str:
        return fingerprint_paths(
            self.spark, table_folders(self.spark, self.data_dir, "services")
        )

    def _current_services(self, fingerprint: str) -> DataFrame:
        """Return the source services, merged by id with their stored languages, status and versions."""
        stored_fingerprint = self.services.notes().get("source")
        if stored_fingerprint == fingerprint:
            return self.services.read()
        source = read_table(self.spark, self.data_dir, "services").withColumns(
            {
                f"{column}_version": lit(None).cast(version_type(column))
                for column in VERSION_FIELDS
            }
        )
        if stored_fingerprint is None:
            return source
        stored_cols = [
            name for column in VERSION_FIELDS for name in (column, f"{column}_version")
        ]
        joined = source.join(
            self.services.read().select("id", struct(*stored_cols).alias("_stored")),
            "id",
            "left",
        )
        return joined.withColumns(
            {n: expr(f"IF(_stored IS NULL, {n}, _stored.{n})") for n in stored_cols}
        ).drop("_stored")


def table_write_lock(table: PublishedTable) -> AbstractContextManager[None]:
    """Return a lock that serializes read-modify-write cycles on a table to prevent lost updates."""
    return exclusive(
        table.spark, f"{table.root}/_writer", wait_seconds=_TABLE_LOCK_TIMEOUT_SECONDS
    )


@dataclass(frozen=True)
class DatabaseStore:
    """Store backed by a SQL database that supports ``MERGE``. Ids may be numbers or strings.

    ``tables`` overrides table names that differ in the database, and ``lock_dir`` must be a shared directory.
    Records are joined to services in Spark, where string comparison is exact, and only changed rows are written.
    """

    spark: SparkSession
    database: Database
    lock_dir: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(schemas.TABLES[name])
        partition_column = "id" if "id" in schema.names else None
        rows = self.database.select(
            self.spark, f"SELECT * FROM {self._table(name)}", partition_column
        )
        if name == "environments" and "env_pos" not in rows.columns:
            rows = rows.withColumn(
                "env_pos", expr("id" if "id" in rows.columns else "0L")
            )
        return rows.select(*schema.names)

    def only_run_of(self, job: str) -> AbstractContextManager[None]:
        return exclusive(self.spark, f"{self.lock_dir}/{job}")

    def update_services(self, records: DataFrame, column: str) -> int:
        changes = (
            apply_records(self.read("services"), records, column)
            .filter("changed")
            .select("id", column)
        )
        statement = f"""MERGE INTO {self._table("services")} s USING {{records}} r ON s."id" = r."id"
                        WHEN MATCHED THEN UPDATE SET "{column}" = r."{column}" """
        return self.database.load(changes, statement, like=self._table("services"))

    def append_run(self, records: DataFrame, run_stamp: str) -> int:
        history = self._table("status_history")
        statement = f"""INSERT INTO {history} ("id", "service_id", "status", "date_created")
                        SELECT r."id", r."service_id", r."status", r."date_created" FROM {{records}} r
                        WHERE NOT EXISTS (SELECT 1 FROM {history} h WHERE h."id" = r."id")"""
        return self.database.load(
            to_history_rows(records).drop("run_stamp"), statement, like=history
        )

    def _table(self, name: str) -> str:
        return self.tables.get(name, name)
