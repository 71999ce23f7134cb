"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new directory. The change is then committed by adding a small version file that lists the
table's current directories. Readers use the latest version file, so they never see a partial write, and a failed
writer leaves the table unchanged. Files are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, concat, lit
from pyspark.sql.types import StructType

from fleetledger.operators.keyed import get_latest_records, split_by_bloom_filter
from fleetledger.sources.files import Folder, Journal, unique_name

# Above this many directories, small recent writes are compacted to bound the version file size and the paths to read.
MAX_WRITES = 32


class WriterProgress(NamedTuple):
    """A writer's progress marker, committed with the data so that replayed steps are detected and skipped."""

    writer: str
    step: int = 0


@dataclass
class _Version:
    number: int = 0
    adopted: list[str] = field(default_factory=list)
    # Active write directories, oldest first, each mapping its partition values to an active flag.
    writes: dict[str, dict[str, bool]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has_reached(self, progress: WriterProgress | None) -> bool:
        return (
            progress is not None
            and self.progress.get(progress.writer, -1) >= progress.step
        )

    def retire(self, partitions: Collection[str]) -> None:
        for values in self.writes.values():
            values.update({value: False for value in partitions if value in values})
        self.writes = {
            name: values for name, values in self.writes.items() if any(values.values())
        }

    def only(self, names: Sequence[str]) -> _Version:
        return replace(
            self, adopted=[], writes={name: self.writes[name] for name in names}
        )


class PublishedTable:
    """A table under ``root`` that supports atomic overwrite, append and partition overwrite.

    ``adopt`` lists existing Parquet paths to use as initial data. They are read in place, never copied or modified,
    and missing columns are null. ``partition_by`` names a non-null column of dates, digits or simple strings.
    With a non-null ``key``, appends act as merge-on-read upserts, so only changed rows need to be written.
    If two writers conflict, the later commit fails with ``FileExistsError`` and leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        partition_by: str | None = None,
        adopt: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        if sum(map(bool, (partition_by, adopt, key))) > 1:
            raise ValueError(
                "a table can have partitions, adopted data or a key, but not two of these"
            )
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.key = list(key)
        self._adopt = list(adopt)
        self._versions = Journal(spark, f"{root}/_versions")

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> PublishedTable | None:
        """Load the table under ``root`` from its stored metadata, or return ``None`` if it has no commits."""
        _, metadata = Journal(spark, f"{root}/_versions").newest()
        if not metadata:
            return None
        return cls(
            spark,
            root,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
            key=metadata["key"],
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> PublishedTable:
        """Like ``find``, but raise ``FileNotFoundError`` if the table does not exist."""
        if table := cls.find(spark, root):
            return table
        raise FileNotFoundError(f"no table has been published under {root}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect the result."""
        return self._rows(self._current(), partitions)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on its columns, plus Bloom filter false positives. Other rows are only scanned.

        In a keyed table, appends must never change these columns for a given key.
        """
        return self._rows(
            self._current(),
            narrow=lambda rows: split_by_bloom_filter(rows, keys_df, keys_df.columns)[
                0
            ],
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the Parquet directories of the table or the given partitions, oldest first, for external readers."""
        return self._folders(self._current(), partitions)

    def partitions(self) -> set[str]:
        """Return the values of non-empty partitions as strings."""
        return {
            value
            for values in self._current().writes.values()
            for value, active in values.items()
            if active
        }

    def has_reached(self, progress: WriterProgress) -> bool:
        """Return whether the writer has committed the given step or a later one."""
        return self._current().has_reached(progress)

    def notes(self) -> dict[str, Any]:
        """Return the custom commit metadata, with the latest value for each key."""
        return self._current().notes

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the current version. They can be deleted once no job reads or writes them."""
        active = self._current().writes
        names = Folder(self.spark, self.root).names()
        return sorted(
            f"{self.root}/{name}"
            for name in names
            if name.startswith("write=") and name not in active
        )

    def replace(
        self, rows: DataFrame, progress: WriterProgress | None = None, **notes: Any
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        version = self._current()
        if not version.has_reached(progress):
            version.adopted, version.writes = [], self._write(rows)
            self._commit(version, progress, **notes)

    def replace_with_files(self, path: str | None) -> None:
        """Replace the table's contents with existing Parquet data, read in place. ``None`` truncates the table."""
        version = self._current()
        version.adopted, version.writes = [path] if path else [], {}
        self._commit(version, None)

    def append(
        self, rows: DataFrame, progress: WriterProgress | None = None, **notes: Any
    ) -> None:
        """Append ``rows`` without rewriting existing data. In a keyed table, ``rows`` must have unique keys."""
        self.prepare_append(rows, progress, **notes)()

    def prepare_append(
        self, rows: DataFrame, progress: WriterProgress | None = None, **notes: Any
    ) -> Callable[[], None]:
        """Write the data files for an ``append`` and return a callback that commits them."""
        version = self._current()
        if version.has_reached(progress):
            return lambda: None
        version.writes.update(self._write(rows))
        return lambda: self._commit(version, progress, **notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        progress: WriterProgress | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``partitions``.

        If each partition's rows are already concentrated in a few tasks, pass ``rebalance=False`` to avoid a shuffle.
        """
        if not self.partition_by:
            raise ValueError(f"the table under {self.root} has no partitions")
        version = self._current()
        if not version.has_reached(progress):
            new_writes = self._write(rows, rebalance)
            version.retire(set(partitions).union(*new_writes.values()))
            version.writes.update(new_writes)
            self._commit(version, progress)

    def _current(self) -> _Version:
        _, metadata = self._versions.newest()
        return (
            _Version(**metadata["version"])
            if metadata
            else _Version(adopted=self._adopt)
        )

    def _folders(
        self, version: _Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        paths = list(version.adopted)
        for name, values in version.writes.items():
            selected = [
                value
                for value, active in values.items()
                if active and (partitions is None or value in partitions)
            ]
            if len(selected) == len(values):
                paths.append(f"{self.root}/{name}")
            else:
                paths.extend(
                    f"{self.root}/{name}/{self.partition_by}={value}"
                    for value in selected
                )
        return paths

    def _scan(
        self, version: _Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        paths = self._folders(version, partitions)
        if paths and not version.adopted:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*paths)

    def _rows(
        self,
        version: _Version,
        partitions: Collection[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        names = list(version.writes)
        columns = self.schema.names
        if not self.key or len(names) < 2:
            return narrow(self._scan(version, partitions).select(*columns))
        write_order = array_position(lit(names), concat(lit("write="), "write"))
        upserts = narrow(self._scan(version.only(names[1:]))).withColumn(
            "write", write_order
        )
        latest_upserts = get_latest_records(upserts, self.key, ["write"]).select(
            *columns
        )
        unchanged = narrow(self._scan(version.only(names[:1]))).join(
            upserts.select(*self.key), self.key, "left_anti"
        )
        return unchanged.select(*columns).unionByName(latest_upserts)

    def _write(
        self, rows: DataFrame, rebalance: bool = True
    ) -> dict[str, dict[str, bool]]:
        name = f"write=w{unique_name()}"
        path = f"{self.root}/{name}"
        rows = rows.select(*self.schema.names)
        if not self.partition_by:
            rows.write.parquet(path)
            return {name: {}}
        if rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.write.parquet(path, partitionBy=self.partition_by)
        prefix = f"{self.partition_by}="
        entries = Folder(self.spark, path).names()
        values = [
            entry.removeprefix(prefix) for entry in entries if entry.startswith(prefix)
        ]
        return {name: dict.fromkeys(values, True)} if values else {}

    def _merge_recent_writes(self, version: _Version) -> None:
        """Compact from the first write no larger than all later ones combined, to limit write amplification."""
        names = list(version.writes)
        sizes = [Folder(self.spark, f"{self.root}/{name}").size() for name in names]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(names) - 2,
        )
        version.writes = version.only(names[:start]).writes | self._write(
            self._rows(version.only(names[start:]))
        )

    def _commit(
        self, version: _Version, progress: WriterProgress | None, **notes: Any
    ) -> None:
        if len(version.writes) > MAX_WRITES:
            self._merge_recent_writes(version)
        version.number += 1
        version.notes |= notes
        if progress is not None:
            version.progress[progress.writer] = progress.step
        layout = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "key": self.key,
        }
        self._versions.add(version.number, layout | {"version": asdict(version)})


def publish(rows: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Create or overwrite the table under ``root`` with ``rows`` and read it back."""
    table = PublishedTable(rows.sparkSession, root, rows.schema, partition_by)
    table.replace(rows)
    return table.read()
