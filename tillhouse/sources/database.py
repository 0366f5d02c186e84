"""A folder of Parquet tables with atomic commits.

Parquet cannot be updated in place, and a plain overwrite loses the table if the job fails. Every
write therefore goes to a new folder, and a commit then publishes a small manifest that lists the
folders of each table:

    ROOT/NAME.parquet          a table that no job has modified yet
    ROOT/NAME/write=<id>/      the data files of one write
    ROOT/_commits/<n>.json     the manifest of all tables as of commit n

Readers use the latest commit, so they never see a partial write, and several tables can be updated
atomically. Nothing is ever deleted. A database supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from copy import deepcopy
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.model.table import Field, SchemaMismatch, Table
from tillhouse.session import warn_if_skew_undetectable
from tillhouse.sources.folder import Folder
from tillhouse.sources.scratch import DENSE_CODEC, allocate_scratch_path
from tillhouse.sources.threads import run_concurrently

COMMITS_DIR = "_commits"
# Naming write folders like partitions lets one scan cover the partitions of many writes.
WRITE_COLUMN = "write"
WRITE_PARTITION_PREFIX = f"/{WRITE_COLUMN}="
BROADCAST_BYTES = 4 << 20
SMALL_WRITE_BYTES = 128 << 20


class MissingTableError(LookupError):
    """The table does not exist in the database."""


class WriteConflictError(RuntimeError):
    """Another writer committed first. Nothing was changed; run the job again."""


class Snapshot:
    """A point-in-time view of a database. DataFrames read from it never change.

    `state` is the content of a commit file: its `version`, the column `types` and `folders` of each
    of its `tables`, and the progress of its `streams`. A table that is not stored here is read from
    the database that `fallback_sources` maps it to, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        state: dict,
        fallback_sources: dict[str, Snapshot],
    ):
        self.spark = spark
        self.folder = folder
        self._state = state
        self._lenders = fallback_sources

    def in_session(self, spark: SparkSession) -> Snapshot:
        """Return the same snapshot bound to another Spark session."""
        return Snapshot(spark, self.folder, self._state, self._lenders)

    def exists(self, table: Table) -> bool:
        return table.name in self._lenders or self.holds(table)

    def holds(self, table: Table) -> bool:
        """Return whether the table is stored in this database, ignoring fallback sources."""
        return table.name in self._state["tables"] or self.folder.exists(
            _get_plain_table_path(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self._scan(table, self.locations(table))

    def read_between(self, table: Table, lower: Column, upper: Column) -> DataFrame:
        """Read rows whose partitioning column is in an inclusive range, with partition pruning.

        Unless the partition transform preserves order, `lower` and `upper` must be equal.
        """
        spec = table.partitioning
        partition_filter = F.col(spec.name).between(
            spec.derive(lower), spec.derive(upper)
        )
        df = self._scan(table, self.locations(table), partition_filter)
        return df.filter(F.col(spec.column).between(lower, upper))

    def read_for_lookup(self, table: Table) -> DataFrame:
        """Read a table, adding a broadcast hint if its files are small enough."""
        size_bytes = sum(map(self.folder.size, self.locations(table)))
        return (
            F.broadcast(self.read(table))
            if size_bytes <= BROADCAST_BYTES
            else self.read(table)
        )

    def read_each(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def verify(self, table: Table) -> None:
        """Raise `SchemaMismatch` if a declared column is missing or stored with another type.

        `read` would silently fill a missing column with nulls.
        """
        entry = self._entry(table)
        declared_types = _get_column_types(table.schema)
        stored_types = entry["types"]
        if _get_plain_table_path(table) in entry["folders"]:
            stored_types = _get_column_types(
                self.spark.read.parquet(
                    self.folder.resolve(_get_plain_table_path(table))
                ).schema
            )
        if not declared_types.items() <= stored_types.items():
            raise SchemaMismatch(
                f"{table.name} declares {declared_types} but holds {stored_types}"
            )

    def row_counts(self, *tables: Table) -> dict[str, int]:
        """Return the row count of each table, from its Parquet footers."""
        counts = run_concurrently(
            self.spark, *(self.read(table).count for table in tables)
        )
        return {table.name: count for table, count in zip(tables, counts, strict=True)}

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the table's data files or folders."""
        if table.name in self._lenders and not self.holds(table):
            return self._lenders[table.name].locations(table)
        return [self.folder.resolve(name) for name in self._entry(table)["folders"]]

    def highest_key(self, table: Table) -> int:
        """Return the maximum key, or 0 for an empty table. Scans the keys unless it is cached."""
        cached_max = self._entry(table).get("highest_key")
        return (
            (self.read(table).agg(F.max(table.key)).first()[0] or 0)
            if cached_max is None
            else cached_max
        )

    def progress(self, stream_name: str) -> dict:
        """Return the metadata that a stream saved with `record_progress`."""
        return self._state.get("streams", {}).get(stream_name, {})

    def batches_done(self, stream_name: str) -> int:
        """Return the number of micro-batches that a stream has committed to this database."""
        return self.progress(stream_name).get("batches", 0)

    def _as_stored(self, table: Table) -> Table:
        """Return the table definition extended with any stored but undeclared columns."""
        types = self._entry(table)["types"]
        extra_columns = (name for name in types if name not in table.columns)
        return table.extended(
            *(Field(name, DataType.fromDDL(types[name])) for name in extra_columns)
        )

    def _scan(
        self, table: Table, paths: list[str], partition_filter: Column | None = None
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, table)
        scans, paths_by_base = [], defaultdict(list)
        for path in paths:
            if WRITE_PARTITION_PREFIX in path:
                paths_by_base[path.rpartition(WRITE_PARTITION_PREFIX)[0]].append(path)
            else:
                # An externally written table may have any partition layout.
                scans.append(self.spark.read.schema(table.schema).parquet(path))

        schema = table.schema
        if table.partitioning:
            schema.add(table.partitioning.name, table.partitioning.data_type)
        for base_path, write_paths in paths_by_base.items():
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*write_paths)
            )
            scans.append(
                df if partition_filter is None else df.filter(partition_filter)
            )
        return reduce(
            DataFrame.union, (_select_table_columns(table, df) for df in scans)
        )

    def _entry(self, table: Table) -> dict:
        declared_types = _get_column_types(table.schema)
        entry = self._state["tables"].get(table.name)
        if entry is None:
            if not self.holds(table):
                raise MissingTableError(
                    f"there is no table {table.name} in {self.folder.uri}"
                )
            return {"types": declared_types, "folders": [_get_plain_table_path(table)]}
        if any(
            entry["types"].get(name, dtype) != dtype
            for name, dtype in declared_types.items()
        ):
            raise SchemaMismatch(
                f"{table.name} declares {declared_types} but holds {entry['types']}"
            )
        return entry


class Database(Snapshot):
    """The database under `root`, as of its latest commit and those made through this object."""

    def __init__(self, spark: SparkSession, root: str):
        warn_if_skew_undetectable(spark)
        super().__init__(spark, Folder(spark, root), {"version": 0, "tables": {}}, {})
        if commits := self.folder.children(COMMITS_DIR):
            self._state = json.loads(
                self.folder.read_text(f"{COMMITS_DIR}/{commits[-1]}")
            )

    def refresh(self) -> None:
        """Advance to the latest commit, picking up changes from other writers."""
        while self.folder.exists(
            commit_path := _get_commit_path(self._state["version"] + 1)
        ):
            self._state = json.loads(self.folder.read_text(commit_path))

    def begin(self) -> Transaction:
        """Start a transaction. As a context manager it commits unless the block raises."""
        return Transaction(self)

    def create(self, *tables: Table) -> None:
        with self.begin() as txn:
            txn.create(*tables)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        with self.begin() as txn:
            return txn.replace(table, rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        with self.begin() as txn:
            return txn.append(table, rows)

    def compact(self, *tables: Table) -> None:
        """Rewrite each table into a single folder of this database, using its declared layout."""
        with self.begin() as txn:
            for table in tables:
                txn.replace(table, table.clustered(txn.read(table)))

    def open_target(
        self,
        root: str | None,
        reads: Sequence[Table] = (),
        copies: Sequence[Table] = (),
    ) -> Database:
        """Open the target database under `root` for a job that uses this one as its source.

        The schemas of all given tables are validated first, so that a job fails before it writes.
        Tables missing from the target are read from the source until the job replaces or copies
        them. Those in `copies`, which the job will append to, are copied immediately. Without a
        `root`, the target is created in scratch space.
        """
        target = Database(
            self.spark, root or allocate_scratch_path(self.spark, "database")
        )

        def validate_schema(table: Table) -> None:
            databases_with_table = [
                database for database in (self, target) if database.holds(table)
            ]
            for database in databases_with_table or [self]:
                database.verify(table)

        run_concurrently(
            self.spark,
            *(partial(validate_schema, table) for table in (*reads, *copies)),
        )
        target._lenders.update({table.name: self for table in (*reads, *copies)})
        with target.begin() as txn:
            run_concurrently(
                self.spark, *(partial(txn.adopt, table) for table in copies)
            )
        return target

    def _publish(self, state: dict) -> None:
        if state == self._state:
            return
        state = {**deepcopy(state), "version": state["version"] + 1}
        try:
            self.folder.publish(
                _get_commit_path(state["version"]), json.dumps(state).encode()
            )
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self.folder.uri} changed while this job ran"
            ) from error
        self._state = state


class Transaction(Snapshot):
    """Staged writes, visible only to this transaction until `commit` publishes them atomically."""

    def __init__(self, database: Database):
        state = deepcopy(database._state)
        super().__init__(database.spark, database.folder, state, database._lenders)
        self._database = database

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        for table in tables:
            if not self.exists(table):
                self.truncate(table)

    def adopt(self, table: Table) -> None:
        """Copy a table from its source in its declared layout, unless it is already stored here.

        Each task sorts and writes its own input, without a shuffle. `compact` balances file sizes.
        """
        if not self.holds(table):
            table = self._lenders[table.name]._as_stored(table)
            self.replace(table, self.read(table))

    def truncate(self, table: Table) -> None:
        self._set_folders(table, [])

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, which may read from it. Return the rows as stored."""
        return self._write(table, rows, kept=[])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` without rewriting existing data. Return the appended rows as stored."""
        self.create(table)
        return self._write(table, rows, kept=self._entry(table)["folders"])

    def split(
        self, rows: DataFrame, is_rejected: Column, accepted: Table, rejected: Table
    ) -> None:
        """Overwrite two tables in one pass over `rows`, routing each row by `is_rejected`.

        `rejected` must have all columns of `accepted`.
        """
        base_path = f"{accepted.name}/split-{uuid4()}"
        destination = F.when(is_rejected, rejected.name).otherwise(accepted.name)
        routed_rows = rejected.conform(rows).withColumn(WRITE_COLUMN, destination)
        routed_rows.write.parquet(
            self.folder.resolve(base_path), partitionBy=WRITE_COLUMN
        )
        for table in (accepted, rejected):
            write_folder = f"{base_path}{WRITE_PARTITION_PREFIX}{table.name}"
            self._set_folders(
                table, [write_folder] if self.folder.exists(write_folder) else []
            )

    def append_each(self, rows_by_table: Mapping[Table, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.append, *item) for item in rows_by_table.items())
        )

    def merge_small_writes(self, table: Table) -> None:
        """Compact a table's small writes into one, leaving large writes untouched."""
        entry = self._entry(table)
        write_folders = (
            name for name in entry["folders"] if WRITE_PARTITION_PREFIX in name
        )
        small_folders = [
            name for name in write_folders if self.folder.size(name) < SMALL_WRITE_BYTES
        ]
        if len(small_folders) > 1:
            df = self._scan(
                table, [self.folder.resolve(name) for name in small_folders]
            )
            retained_folders = [
                name for name in entry["folders"] if name not in small_folders
            ]
            self._write(table, table.clustered(df), kept=retained_folders)
            self.note_highest_key(table, entry.get("highest_key"))

    def note_highest_key(self, table: Table, max_key: int | None) -> None:
        """Cache the maximum key so `highest_key` can skip its scan until the table's next write."""
        self._state["tables"][table.name] = {
            **self._entry(table),
            "highest_key": max_key,
        }

    def record_progress(self, stream_name: str, **progress) -> None:
        """Stage JSON-serializable stream metadata to commit with this transaction's writes."""
        self._state.setdefault("streams", {})[stream_name] = {
            **self.progress(stream_name),
            **progress,
        }

    def commit(self) -> None:
        """Publish all writes atomically.

        Raises `WriteConflictError` if another writer committed first.
        """
        self._database._publish(self._state)

    def _write(self, table: Table, rows: DataFrame, kept: list[str]) -> DataFrame:
        write_folder = f"{table.name}{WRITE_PARTITION_PREFIX}{uuid4()}"
        path = self.folder.resolve(write_folder)
        rows, partition_columns = table.conform(rows), []
        if table.partitioning:
            rows = rows.withColumn(table.partitioning.name, table.partitioning.value)
            partition_columns = [table.partitioning.name]
        if table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        rows.write.parquet(
            path, partitionBy=partition_columns or None, compression=DENSE_CODEC
        )
        self._set_folders(
            self._as_stored(table) if kept else table, [*kept, write_folder]
        )
        return self._scan(table, [path])

    def _set_folders(self, table: Table, folders: list[str]) -> None:
        self._state["tables"][table.name] = {
            "types": _get_column_types(table.schema),
            "folders": folders,
        }


def read_tables(spark: SparkSession, root: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the database under `root`, all as of the same commit."""
    return Database(spark, root).read_each(*tables)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that Catalyst recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.data_type).alias(field.name) for field in table.fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def _select_table_columns(table: Table, rows: DataFrame) -> DataFrame:
    return rows if rows.columns == table.columns else rows.select(*table.columns)


def _get_commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}.json"


def _get_plain_table_path(table: Table) -> str:
    return f"{table.name}.parquet"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
