"""Versioned snapshots of Parquet tables, with atomic multi-table commits.

A move between the catalogue and the archive changes six tables, and Parquet has no multi-table transactions.
Each run therefore writes to its own directories and then commits a small manifest with the location of every
table. Readers use the latest manifest, so they never see a partial run. Unchanged data is referenced in place
rather than copied.

    output/_manifests/0000000002.json
    output/videos/run=0000000002-1f0c9a7e/part-....parquet
    output/viewings/run=0000000002-1f0c9a7e/view_day=2024-01-30/part-....parquet
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType

from replaylake.functions.times import timestamp_literal, to_date, within
from replaylake.session import new_checkpoint_path, run_concurrently
from replaylake.sources.files import Folder
from replaylake.sources.schema import TABLES

_MANIFEST_DIR = "_manifests"
_APPENDS_PER_MERGE = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLocation:
    """A table's data paths: unpartitioned directories in `flat`, and `view_day` partitions in `daily`."""

    schema: dict
    flat: list[str] = field(default_factory=list)
    daily: list[str] = field(default_factory=list)
    format: str = "parquet"
    n_appends: int = 0

    @property
    def paths(self) -> list[str]:
        return self.flat + self.daily


@dataclass
class Snapshot:
    """A set of named tables. A published snapshot also has a `folder`, a `version` and job progress in `notes`."""

    spark: SparkSession
    locations: dict[str, TableLocation] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    folder: str | None = None
    version: int = 0

    def __contains__(self, name: str) -> bool:
        return name in self.locations

    def __getitem__(self, name: str) -> DataFrame:
        location = self.locations[name]
        if location.daily:
            return self.by_day(name).select(*StructType.fromJson(location.schema).names)
        return self._read_flat(location)

    def by_day(self, name: str) -> DataFrame:
        """Read a viewings table with its `view_day` column. Filters on that column prune partitions."""
        location = self.locations[name]
        schema = StructType.fromJson(location.schema)
        if "view_day" not in schema.names:
            schema.add("view_day", DateType())
        paths_by_base = defaultdict(list)
        for path in location.daily:
            paths_by_base[dirname(dirname(path))].append(path)
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .drop("run")
            for base_path, paths in paths_by_base.items()
        ]
        if location.flat or not dfs:
            dfs.append(_with_view_day(self._read_flat(location)))
        return reduce(DataFrame.unionByName, dfs)

    def on_days(self, name: str, days: Collection[date | None]) -> DataFrame:
        """Read the rows for `days` without listing other partitions. None selects rows with a null date."""
        partition_names = {f"view_day={day or _NULL_PARTITION}" for day in days}
        location = self.locations[name]
        pruned = replace(
            location,
            daily=[
                path for path in location.daily if basename(path) in partition_names
            ],
        )
        return (
            Snapshot(self.spark, {name: pruned})
            .by_day(name)
            .filter(_day_partition_filter(days))
        )

    def viewings_from(
        self, start: datetime | date, end: datetime | date | None = None
    ) -> DataFrame:
        """Read the viewings in [`start`, `end`) with `view_day`, pruning partitions outside that range."""
        viewings = self.by_day("viewings").filter(
            col("view_day") >= to_date(timestamp_literal(start))
        )
        if end is None:
            return viewings.filter(col("viewed_at") >= timestamp_literal(start))
        return viewings.filter(
            (col("view_day") <= to_date(timestamp_literal(end)))
            & within("viewed_at", start, end)
        )

    def _read_flat(self, location: TableLocation) -> DataFrame:
        schema = StructType.fromJson(location.schema)
        if not location.flat:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(location.flat, location.format, schema)


Source = str | Snapshot


def load_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Load the latest snapshot published in `folder`, or return None if there is none."""
    root = Folder(spark, folder)
    version = _get_latest_version(root)
    if not version:
        return None
    manifest = json.loads(root.read_text(_manifest_path(version)))
    locations = {
        name: TableLocation(**entry) for name, entry in manifest["tables"].items()
    }
    return Snapshot(spark, locations, manifest["notes"], root.path, version)


def open_site(spark: SparkSession, source: Source) -> Snapshot:
    """Load the site's tables from a job's output directory or a directory of `<table>.parquet` entries."""
    if isinstance(source, Snapshot):
        return source
    if published := load_latest_snapshot(spark, source):
        return published
    path = Folder(spark, source).path
    return Snapshot(
        spark,
        {
            name: TableLocation(table.schema.jsonValue(), [f"{path}/{name}.parquet"])
            for name, table in TABLES.items()
        },
    )


def with_empty_tables(
    snapshot: Snapshot, schemas: Mapping[str, StructType | str]
) -> Snapshot:
    """Return a copy of the snapshot with the given tables created or reset as empty. Schemas may be DDL strings."""
    empty = {
        name: TableLocation(
            (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            ).jsonValue()
        )
        for name, schema in schemas.items()
    }
    return Snapshot(
        snapshot.spark,
        snapshot.locations | empty,
        snapshot.notes,
        snapshot.folder,
        snapshot.version,
    )


class Draft(Snapshot):
    """An uncommitted snapshot of `folder`, published when its `with` block exits without an exception.

    It starts from the tables in `base`, or by default those already in `folder`. Each table can be written once.
    Reads see the draft's own writes, so later steps start from files rather than ever-growing query plans.

    Tables listed in `by_day`, or already partitioned by day, are written partitioned by `view_day`. Overwriting
    such a table with its own `by_day` rows plus a `changed` flag rewrites only the changed partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        base: Snapshot | None = None,
        by_day: Iterable[str] = (),
    ):
        self._root = Folder(spark, folder or new_checkpoint_path(spark))
        base = base or _load_existing_snapshot(spark, self._root)
        in_place = base.folder == self._root.path
        version = (base.version if in_place else _get_latest_version(self._root)) + 1
        super().__init__(
            spark,
            dict(base.locations),
            dict(base.notes) if in_place else {},
            self._root.path,
            version,
        )
        self._by_day = {
            *by_day,
            *(name for name, location in self.locations.items() if location.daily),
        }
        self._run = f"run={version:010d}-{uuid.uuid4().hex[:8]}"

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.publish()

    def publish(self) -> None:
        """Commit the manifest. Fails if another run has published to the directory since this draft was created."""
        tables = {name: asdict(location) for name, location in self.locations.items()}
        self._root.create_text(
            _manifest_path(self.version),
            json.dumps({"notes": self.notes, "tables": tables}),
        )

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}/{self._run}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        self._replace(name, rows)
        return self[name]

    def write_all(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite `tables` and append the rows in `append`, running all writes concurrently."""
        actions = [
            partial(self._replace, name, rows) for name, rows in (tables or {}).items()
        ]
        actions += [
            partial(self.append, name, rows) for name, rows in (append or {}).items()
        ]
        run_concurrently(self.spark, actions)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, periodically compacting earlier appends to limit a stream's directory count."""
        rows = _select_declared_columns(name, rows)
        existing = self.locations.get(name, TableLocation(rows.schema.jsonValue()))
        n_appends = existing.n_appends + 1
        if name not in self._by_day and (
            n_to_compact := _count_folders_to_compact(n_appends)
        ):
            rows = self._read_flat(
                replace(existing, flat=existing.flat[-n_to_compact:])
            ).unionByName(rows)
            existing = replace(existing, flat=existing.flat[:-n_to_compact])
        written = self._store(name, rows)
        self.locations[name] = replace(
            existing,
            flat=existing.flat + written.flat,
            daily=existing.daily + written.daily,
            n_appends=n_appends,
        )

    def replace_days(self, name: str, rows: DataFrame) -> None:
        """Overwrite only the day partitions present in `rows` (dynamic partition overwrite)."""
        written = self._store(name, rows)
        overwritten_partitions = set(map(basename, written.daily))
        unchanged_paths = [
            path
            for path in self.locations[name].daily
            if basename(path) not in overwritten_partitions
        ]
        self.locations[name] = replace(written, daily=unchanged_paths + written.daily)

    def write_lines(self, name: str, lines: DataFrame) -> None:
        """Write a single text column as UTF-8 files, with a line feed after each row."""
        path = self.path_of(name)
        lines.write.text(path)
        self.locations[name] = TableLocation(
            lines.toDF("value").schema.jsonValue(), [path], format="text"
        )

    def _replace(self, name: str, rows: DataFrame) -> None:
        if (
            "changed" in rows.columns
            and name in self._by_day
            and not self.locations[name].flat
        ):
            changed_days = [
                day
                for (day,) in rows.filter("changed")
                .select("view_day")
                .distinct()
                .collect()
            ]
            self.replace_days(name, rows.filter(_day_partition_filter(changed_days)))
        else:
            self.locations[name] = self._store(name, rows)

    def _store(self, name: str, rows: DataFrame) -> TableLocation:
        rows = _select_declared_columns(name, rows)
        path = self.path_of(name)
        if name not in self._by_day:
            rows.write.parquet(path)
            return TableLocation(rows.schema.jsonValue(), flat=[path])
        # Rebalance to write each small partition as one file and split skewed partitions across tasks.
        _with_view_day(rows).hint("rebalance", "view_day").write.partitionBy(
            "view_day"
        ).parquet(path)
        partitions = (
            entry
            for entry in self._root.names_in(f"{name}/{self._run}")
            if entry.startswith("view_day=")
        )
        return TableLocation(
            rows.schema.jsonValue(),
            daily=[f"{path}/{partition}" for partition in partitions],
        )


def _load_existing_snapshot(spark: SparkSession, root: Folder) -> Snapshot:
    """Load any tables already in `root`, so that they stay visible after a report is published there."""
    has_tables = _get_latest_version(root) or any(
        root.has(f"{name}.parquet") for name in TABLES
    )
    return open_site(spark, root.path) if has_tables else Snapshot(spark)


def _select_declared_columns(name: str, rows: DataFrame) -> DataFrame:
    return rows.select(*TABLES[name].columns) if name in TABLES else rows


def _count_folders_to_compact(n_appends: int) -> int:
    """Return how many of the latest directories to compact. Compaction is tiered to limit write amplification."""
    if n_appends % _APPENDS_PER_MERGE:
        return 0
    return (
        _APPENDS_PER_MERGE
        - 1
        + _count_folders_to_compact(n_appends // _APPENDS_PER_MERGE)
    )


def _day_partition_filter(days: Collection[date | None]) -> Column:
    return col("view_day").isin(list(days)) | (
        col("view_day").isNull() & lit(None in days)
    )


def _with_view_day(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "view_day" in rows.columns
        else rows.withColumn("view_day", to_date("viewed_at"))
    )


def _manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _get_latest_version(root: Folder) -> int:
    manifests = (
        name for name in root.names_in(_MANIFEST_DIR) if name.endswith(".json")
    )
    return max((int(name.removesuffix(".json")) for name in manifests), default=0)
