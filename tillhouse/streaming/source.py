"""Streaming source that reads a table's existing files, then new files as they are added."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillhouse.model.table import Table
from tillhouse.sources.database import WRITE_PARTITION_PREFIX, Database, Snapshot
from tillhouse.sources.folder import Folder

BATCH_BYTES = 1 << 30
MIN_BATCHES = 3
# By default Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession, path: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files under `path` as a stream with the table's declared schema.

    Each micro-batch reads whole files up to `batch_bytes`, and always at least one file. Remaining
    files are deferred to later batches.
    """
    return (
        _create_stream_reader(spark, table, batch_bytes)
        .parquet(path)
        .select(*table.columns)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def consume_table_stream(
    source: Snapshot,
    table: Table,
    target: Database,
    stream_name: str,
    consumer: Callable[[DataFrame], DataStreamWriter],
    batch_bytes: int = BATCH_BYTES,
    min_batches: int = MIN_BATCHES,
) -> None:
    """Run `consumer` on the table rows that the named stream has not yet processed.

    Both externally added and job-committed files are read in place. For each kind, the batch size
    is capped at the smaller of `batch_bytes` and the table size divided by `min_batches`. Only a
    single-file table is first staged as chunks in `target`, because Spark cannot split a file
    across micro-batches.

    If previously streamed rows have been rewritten, the stream restarts with a new checkpoint.
    Consumers must therefore keep their aggregates in streaming state or ignore duplicate rows.
    """
    if batch_bytes < 1 or min_batches < 1:
        raise ValueError("a stream needs at least one batch, of at least one byte")
    folder = source.folder
    locations = source.locations(table)
    max_bytes = max(
        min(batch_bytes, ceil(sum(map(folder.size, locations)) / min_batches)), 1
    )
    single_file = next(filter(folder.file_version, locations), None)
    staging_table = replace(table, name=f"{stream_name}_pieces")

    with target.begin() as txn:
        progress = txn.progress(stream_name)
        if "sources" not in progress or _was_rewritten(
            folder, locations, progress["sources"]
        ):
            txn.record_progress(
                stream_name, batches=0, restarts=progress.get("restarts", -1) + 1
            )
            if single_file:
                source_df = source.spark.read.schema(table.schema).parquet(single_file)
                num_partitions = ceil(folder.size(single_file) / max_bytes)
                txn.replace(
                    staging_table,
                    source_df.repartitionByRange(num_partitions, table.key),
                )
        first_files = ((path, folder.first_file(path)) for path in locations)
        fingerprints = [
            [path, file, folder.file_version(file)]
            for path, file in first_files
            if file
        ]
        txn.record_progress(stream_name, sources=fingerprints)

    streams = [
        _read_committed_writes(
            source,
            table,
            [path for path in locations if WRITE_PARTITION_PREFIX in path],
            max_bytes,
        )
    ]
    for path in locations:
        if path == single_file:
            streams.append(
                read_folder_stream(
                    source.spark, *target.locations(staging_table), table, 1
                )
            )
        elif WRITE_PARTITION_PREFIX not in path:
            streams.append(read_folder_stream(source.spark, path, table, max_bytes))
    run_available_now(consumer(reduce(DataFrame.union, streams)))


def _was_rewritten(
    folder: Folder, locations: list[str], fingerprints: list[list[str]]
) -> bool:
    """Return whether any previously streamed location was removed or rewritten.

    Each location is fingerprinted by the version of one file, which a rewrite would replace.
    """
    return any(
        path not in locations or folder.file_version(file) != version
        for path, file, version in fingerprints
    )


def _read_committed_writes(
    source: Snapshot, table: Table, paths: list[str], batch_bytes: int
) -> DataFrame:
    """Stream the committed writes in `paths`, using a glob that excludes uncommitted writes."""
    root = source.folder.uri
    relative_paths = [path.removeprefix(f"{root}/") for path in paths] or [
        f"{table.name}{WRITE_PARTITION_PREFIX}none"
    ]
    pattern = (
        re.sub(r"[][{}*?\\]", r"\\\g<0>", root) + "/{" + ",".join(relative_paths) + "}"
    )
    reader = _create_stream_reader(source.spark, table, batch_bytes)
    return reader.option("recursiveFileLookup", True).parquet(pattern)


def _create_stream_reader(
    spark: SparkSession, table: Table, batch_bytes: int
) -> DataStreamReader:
    limits = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": UNLIMITED_FILE_AGE}
    return spark.readStream.schema(table.schema).options(**limits)
