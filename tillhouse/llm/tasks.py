"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import slice_by_size, run_offsets
from tillhouse.sources.folder import Folder
from tillhouse.sources.scratch import allocate_scratch_path

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to `text` in chunks, as an Arrow UDF.

    Nulls are first replaced with empty strings, and invalid UTF-8 with the replacement character.
    """
    ship_library(SparkSession.active())

    def apply_in_chunks(texts):
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in slice_by_size(_estimate_row_bytes(texts), CHUNK_BYTES)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(
        F.make_valid_utf8(text.cast("string"))
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `func` with `mapInArrow`, shipping this library first and releasing memory afterwards."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by `key`, to avoid one call per group.

    `df` must be partitioned by `key`, a non-null long column, and group sizes must be bounded.
    """

    def process_partition(batches: Batches) -> Batches:
        return map(func, _rebatch_by_group(batches, key))

    return map_batches(df.sortWithinPartitions(key), process_partition, schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Regroup rows into batches with about `target_bytes` of `text`, never splitting a text."""
    pending = []
    for batch in batches:
        if pending:
            free_bytes = target_bytes - _estimate_row_bytes(pending[0]["text"]).sum()
            split_index = int(
                np.searchsorted(
                    _estimate_row_bytes(batch["text"]).cumsum(), free_bytes, "right"
                )
            )
            pending = [pa.concat_batches([*pending, batch[:split_index]])]
            batch = batch[split_index:]
        for chunk in slice_by_size(_estimate_row_bytes(batch["text"]), target_bytes):
            yield from pending
            pending = [batch[chunk]]
    yield from pending


def release_memory() -> None:
    """Return freed memory to the operating system.

    Arrow and libc each retain freed memory in their own pool. Without this, a worker would hold
    the peak usage of both pools at once, including during subsequent tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each action's shuffle files as soon as it completes."""
    return _override_conf(spark, SHUFFLE_CLEANUP_SETTING, "true")


def with_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, limit the Arrow batch size, as Spark holds several copies of each batch."""
    return _override_conf(spark, BATCH_BYTES_SETTING, str(CHUNK_BYTES))


@cache
def ship_library(spark: SparkSession) -> None:
    """Send this library's source to the executors, so that it need not be installed there."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, allocate_scratch_path(spark, "library"))
    name = f"library-{uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.resolve(name))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        last_group_start = int(run_offsets(rows[key].to_numpy())[-2])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending
