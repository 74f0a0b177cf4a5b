"""A Parquet table with atomic writes.

Each write goes to a new directory, ``load=<name>/day=<date>/``, and becomes visible once a small
JSON file in ``_commits/`` lists it. Files are never modified or deleted, so a failed job leaves the
table unchanged, and a DataFrame read from a table is a snapshot unaffected by later writes. A table
supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, time
from functools import cached_property, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.clock import wall_time
from tickwarden.functions.times import to_local_date, truncate_to_hour
from tickwarden.plans.joins import lookup_join
from tickwarden.schemas import DATE, STRING, columns
from tickwarden.sources.files import HadoopDirectory
from tickwarden.sources.inputs import create_empty_df

# A job that writes every minute compacts its loads once this many have accumulated.
LOADS_PER_COMPACTION = 60
_LOAD, _DAY, _PERIOD = "load", "day", "_period"
# Parquet skips whole pages using their statistics, so a single-key lookup reads this many rows.
_SORTED_PAGE_ROWS = 1000


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``dated_by`` is the date or UTC timestamp column that determines a row's day partition. With an
    ``upsert_key``, a row replaces the one with the same key in an earlier load, which must have the
    same day. A write fails on a null in ``dated_by``, the key's first column or a ``required``
    column. ``sorted_by`` sets the file sort order and should list the columns readers filter on.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    upsert_key: Sequence[str] = ()
    required: Sequence[str] = ()
    sorted_by: Sequence[str] = ()


class Step(NamedTuple):
    """Identifies a write that must be applied only once. Sequence numbers increase per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    replaced_at: int = 0
    adopted: str | None = None
    # Maps each load to its day partitions, oldest load first.
    loads: dict[str, list[str]] = field(default_factory=dict)
    compacted_at: int = 0
    # Maps each writer to the sequence number and load of its latest write.
    steps: dict[str, tuple[int, str]] = field(default_factory=dict)

    def steps_with(
        self, write_key: Step | None, load: str
    ) -> dict[str, tuple[int, str]]:
        return self.steps | (
            {write_key.writer: (write_key.number, load)} if write_key else {}
        )

    def loads_after(self, version: int) -> dict[str, list[str]]:
        """Return the loads that contain rows written after ``version``."""
        return {
            load: days
            for load, days in self.loads.items()
            if _parse_version_range(load)[1] > version
        }


class Table:
    """A versioned Parquet table that reads as empty until written. ``now`` is its clock."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        now: Callable[[], datetime] = wall_time,
    ):
        self.spark = spark
        self.spec = spec
        self.now = now
        self.folder = HadoopDirectory(spark, path)
        self.was_written = False
        self._known = _Commit()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` using its stored spec, or return None if it does not exist."""
        folder = HadoopDirectory(spark, path)
        if not folder.exists(_commit_file_path(1)):
            return None
        spec = _read_latest_commit(folder)["spec"]
        return cls(
            spark,
            path,
            TableSpec(**spec | {"schema": StructType.fromDDL(spec["schema"])}),
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current().version

    @property
    def load_count(self) -> int:
        """The number of data directories in the current version."""
        current = self._current()
        return len(current.loads) + bool(current.adopted)

    @property
    def has_files(self) -> bool:
        return self.load_count > 0

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current rows, optionally only those dated on or after ``since``."""
        return self._scan(self._current(), since)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the current rows for ``days``, pruning all other partitions."""
        return self._scan(self._current(), min(days), days) if days else self._empty()

    def read_matching(
        self, keys: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current rows that match ``keys`` on some or all of the upsert key columns.

        Non-matching rows are filtered out during the scan, before deduplication.
        """
        if days is None:
            return self._scan(self._current(), keys=keys)
        return (
            self._scan(self._current(), min(days), days, keys)
            if days
            else self._empty()
        )

    def read_added(self, version: int, exact: bool = False) -> DataFrame | None:
        """Read the rows appended after ``version``, or return None if the table was replaced since.

        If compaction merged them with earlier rows, those are included too, unless ``exact`` is
        set, in which case None is returned.
        """
        current = self._current()
        loads = current.loads_after(version)
        has_earlier_rows = any(
            _parse_version_range(load)[0] <= version for load in loads
        )
        if current.replaced_at > version or (exact and has_earlier_rows):
            return None
        return self._scan(_Commit(loads=loads))

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct day partitions that ``rows`` map to in this table."""
        return [row[0] for row in rows.select(self._day).distinct().collect()]

    def missing_columns(self) -> list[str]:
        """Return the schema columns that are absent from the adopted files and so read as null."""
        adopted_path = self._current().adopted
        if adopted_path is None:
            return []
        file_columns = self.spark.read.parquet(adopted_path, mergeSchema=True).columns
        return [name for name in self.spec.schema.names if name not in file_columns]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced or failed writes, for manual cleanup when idle."""
        current = self._current()
        referenced_loads = {
            *current.loads,
            *(load for _, load in current.steps.values()),
        }
        stored_loads = (
            name.partition("=")[2] for name in self.folder.names(f"{_LOAD}=*")
        )
        return [
            self._path_of(load) for load in stored_loads if load not in referenced_loads
        ]

    def has(self, write_key: Step) -> bool:
        """Return whether the write identified by ``write_key`` has been committed."""
        last_write = self._current().steps.get(write_key.writer)
        return last_write is not None and last_write[0] >= write_key.number

    def create(self) -> bool:
        """Create an empty table with the declared schema if none exists. Return True if created."""
        current = self._current()
        if not current.version:
            self._commit(current)
        return not current.version

    def adopt(self, path: str) -> None:
        """Initialize an empty table from existing Parquet files without moving or copying them."""
        current = self._current()
        if self.has_files:
            raise ValueError(f"table {self.spec.name} has been written already")
        source_dir = HadoopDirectory(self.spark, path)
        if not source_dir.exists():
            raise FileNotFoundError(path)
        self._commit(
            current, adopted=source_dir.qualified_path, replaced_at=current.version + 1
        )

    def append(self, rows: DataFrame, write_key: Step | None = None) -> DataFrame:
        """Append rows and return them as stored. Missing schema columns are filled with null.

        If a writer retries its latest ``write_key``, nothing is appended and the rows from the
        first attempt are returned.
        """
        return self.stage(rows, write_key)()

    def stage(
        self, rows: DataFrame, write_key: Step | None = None
    ) -> Callable[[], DataFrame]:
        """Write the data files for an :meth:`append` and return a callable that commits them.

        This lets a job write to several tables concurrently and still commit them in a safe order.
        """
        current = self._current()
        if write_key and self.has(write_key):
            last_number, load = current.steps[write_key.writer]
            return lambda: self._scan(
                _Commit(loads={load: []} if last_number == write_key.number else {})
            )
        load, days = self._write(rows, current.version + 1, current.version + 1)

        def commit() -> DataFrame:
            loads = current.loads | {load: days}
            self._commit(
                current, loads=loads, steps=current.steps_with(write_key, load)
            )
            return self._scan(_Commit(loads={load: days}))

        return commit

    def replace(
        self, rows: DataFrame, write_key: Step | None = None, read_at: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them.

        If they derive from this table, pass the version that was read as ``read_at``. The write
        then fails on a conflict instead of losing rows that another job has added since.
        """
        current = self._current()
        if read_at not in (None, current.version):
            raise FileExistsError(f"table {self.spec.name} was written by another job")
        load, days = self._write(rows, current.version + 1, current.version + 1)
        self._commit(
            current,
            adopted=None,
            loads={load: days},
            replaced_at=current.version + 1,
            compacted_at=current.version + 1,
            steps=current.steps_with(write_key, load),
        )
        return self.read()

    def last_step(self, writer: str) -> int:
        """Return the writer's last committed sequence number, or 0 if it has none."""
        return self._current().steps.get(writer, (0, ""))[0]

    def compact(self, min_loads: int = 2) -> int:
        """Merge the loads written since the last compaction into one. Return the number merged.

        Every read of an unpartitioned upsert table scans all its loads. For such tables, older
        loads are also merged while each is no larger than the total selected so far. This keeps
        the load count low without rewriting a large table for a small change.
        """
        current = self._current()
        to_merge = list(current.loads_after(current.compacted_at))
        older_loads = [load for load in current.loads if load not in to_merge]
        if len(to_merge) < min_loads:
            return 0
        if self.spec.upsert_key and not self.spec.dated_by:
            total_size = sum(map(self._size_of, to_merge))
            while (
                older_loads
                and (load_size := self._size_of(older_loads[-1])) <= total_size
            ):
                to_merge.insert(0, older_loads.pop())
                total_size += load_size
        df = self._scan(_Commit(loads=dict.fromkeys(to_merge, [])))
        load, days = self._write(
            df,
            _parse_version_range(to_merge[0])[0],
            _parse_version_range(to_merge[-1])[1],
        )
        loads = {name: current.loads[name] for name in older_loads} | {load: days}
        self._commit(current, loads=loads, compacted_at=current.version + 1)
        return len(to_merge)

    def _scan(
        self,
        commit: _Commit,
        since: date | None = None,
        days: Collection[date] = (),
        keys: DataFrame | None = None,
    ) -> DataFrame:
        def matches_date_filter(day: date) -> bool:
            return day in days if days else day >= since

        loads = [
            load
            for load, load_days in commit.loads.items()
            if since is None
            or any(matches_date_filter(date.fromisoformat(day)) for day in load_days)
        ]
        dfs = [self._read_loads(loads)] if loads else []
        if commit.adopted:
            dfs.append(
                self._read_adopted(commit.adopted, since, max(days, default=None))
            )
        if not dfs:
            return self._empty()
        df = reduce(DataFrame.unionByName, dfs)
        if since:
            date_literals = ", ".join(f"DATE '{day}'" for day in days)
            df = df.where(
                f"{_DAY} IN ({date_literals})" if days else f"{_DAY} >= DATE '{since}'"
            )
        if keys is not None:
            df = lookup_join(df, keys, keys.columns, "left_semi")
        if self.spec.upsert_key and len(loads) + bool(commit.adopted) > 1:
            dedup_window = Window.partitionBy(*self.spec.upsert_key).orderBy(
                F.desc(_LOAD)
            )
            df = df.withColumn("_age", F.row_number().over(dedup_window)).where(
                "_age = 1"
            )
        return df.select(*self.spec.schema.names)

    def _read_loads(self, loads: list[str]) -> DataFrame:
        schema = columns(*self.spec.schema, **{_LOAD: STRING, _DAY: DATE})
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(self._path_of, loads))

    def _read_adopted(
        self, path: str, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        df = self.spark.read.schema(self.spec.schema).parquet(path)
        if start_date and not self._is_dated_by_date():
            # These files have no day partitions, so filter the raw column for predicate pushdown.
            timestamp_col = F.col(self.spec.dated_by)
            df = df.where(timestamp_col >= datetime.combine(start_date, time.min, UTC))
            if end_date:
                df = df.where(
                    timestamp_col <= datetime.combine(end_date, time.max, UTC)
                )
        return df.withColumns({_LOAD: F.lit(""), _DAY: self._day})

    def _write(
        self, rows: DataFrame, first_version: int, last_version: int
    ) -> tuple[str, list[str]]:
        """Write a load covering the given version range and return its name and day partitions."""
        load = f"{last_version:010d}-{first_version:010d}-{uuid.uuid4().hex[:12]}"
        self._writer(self._conform(rows)).parquet(self._path_of(load))
        partition_dirs = self.folder.names(f"{_LOAD}={load}/{_DAY}=*")
        return load, [name.partition("=")[2] for name in partition_dirs]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer that splits a large day across files, by sort key range or else by hour."""
        sort_cols = self.spec.sorted_by
        partition_cols = [_DAY] if self.spec.dated_by else []
        if partition_cols and sort_cols:
            rows = rows.withColumn(_DAY, self._day).orderBy(_DAY, *sort_cols)
        elif partition_cols:
            period = (
                self._day
                if self._is_dated_by_date()
                else truncate_to_hour(self.spec.dated_by)
            )
            dated_df = rows.withColumns({_DAY: self._day, _PERIOD: period})
            rows = dated_df.hint("rebalance", _PERIOD).drop(_PERIOD)
        elif sort_cols:
            rows = rows.sortWithinPartitions(*sort_cols)
        write_options = (
            {"parquet.page.row.count.limit": _SORTED_PAGE_ROWS} if sort_cols else {}
        )
        return rows.write.options(**write_options).partitionBy(*partition_cols)

    def _conform(self, rows: DataFrame) -> DataFrame:
        spec, input_columns = self.spec, set(rows.columns)

        def build_cast_expr(name: str) -> str:
            value = name if name in input_columns else "NULL"
            if name in (spec.dated_by, *spec.upsert_key[:1], *spec.required):
                value = f"coalesce({value}, raise_error('{spec.name}.{name} must not be null'))"
            return f"CAST({value} AS {spec.schema[name].dataType.simpleString()}) AS {name}"

        return rows.selectExpr(*map(build_cast_expr, spec.schema.names))

    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.spec.schema)

    @cached_property
    def _day(self) -> Column:
        if self.spec.dated_by is None:
            return F.lit(None).cast(DATE)
        return (
            F.col(self.spec.dated_by)
            if self._is_dated_by_date()
            else to_local_date(self.spec.dated_by)
        )

    def _is_dated_by_date(self) -> bool:
        return self.spec.schema[self.spec.dated_by].dataType == DATE

    def _path_of(self, load: str) -> str:
        return f"{self.folder.path}/{_LOAD}={load}"

    def _size_of(self, load: str) -> int:
        return self.folder.size(f"{_LOAD}={load}")

    def _current(self) -> _Commit:
        if self.folder.exists(_commit_file_path(self._known.version + 1)):
            self._known = _Commit(**_read_latest_commit(self.folder)["state"])
        return self._known

    def _commit(self, current: _Commit, **changes) -> None:
        commit = _Commit(**asdict(current) | changes | {"version": current.version + 1})
        spec = vars(self.spec) | {"schema": self.spec.schema.simpleString()}
        record = {"spec": spec, "state": asdict(commit)}
        self.folder.create(_commit_file_path(commit.version), json.dumps(record))
        self._known, self.was_written = commit, True


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_version_range(load: str) -> tuple[int, int]:
    """Parse the first and last version from a load name. The first defaults to 0 if absent."""
    last, *first, _ = load.split("-")
    return int(first[0]) if first else 0, int(last)


def _read_latest_commit(folder: HadoopDirectory) -> dict:
    """Read the latest commit. Versions are contiguous, so exponential search avoids a listing."""

    def is_missing(version: int) -> bool:
        return not folder.exists(_commit_file_path(version))

    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = (
        bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing) - 1
    )
    return json.loads(folder.read(_commit_file_path(latest_version)))
