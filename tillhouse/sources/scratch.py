"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Every scratch folder gets a new random name and is removed when the application ends, or sooner if
it was pinned within `temporary_pins`. No other folder is ever removed.
"""

from __future__ import annotations

import atexit
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Uses slightly more CPU than Spark's default codec, but produces much smaller files.
DENSE_CODEC = "zstd"


class _ScratchFolder(Folder):
    def __init__(self, spark: SparkSession, label: str):
        app_folder = f"tillhouse-{spark.sparkContext.applicationId}"
        shared_folder = _get_shared_folder(spark).rstrip("/")
        super().__init__(spark, f"{shared_folder}/{app_folder}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path_class(self.uri), True)


_exit_cleanup_folders: list[_ScratchFolder] = []
_current_scope: ContextVar[list[_ScratchFolder]] = ContextVar("scratch_scope")


def allocate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path that does not exist yet and is accessible to all executors."""
    _exit_cleanup_folders.append(folder := _ScratchFolder(spark, label))
    return folder.uri


def pin(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize `rows` in shared scratch space and read them back.

    The result has no lineage, survives executor loss and has accurate size statistics, which Spark
    checks before broadcasting. `dense` trades some CPU for better compression.
    """
    return _materialize_in_scope(_current_scope.get(_exit_cleanup_folders), rows, dense)


@contextmanager
def temporary_pins() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data that `pin` materializes within a block or function when it exits.

    Yields a variant of `pin` bound to the outer scope, for results that must outlive the block.
    """
    outer_scope = _current_scope.get(_exit_cleanup_folders)
    inner_scope = []
    token = _current_scope.set(inner_scope)
    try:
        yield partial(_materialize_in_scope, outer_scope)
    finally:
        _current_scope.reset(token)
        _remove_folders(inner_scope)


@atexit.register
def _remove_at_exit() -> None:
    # The file system is unreachable if the JVM has already shut down.
    with suppress(Py4JError, OSError):
        _remove_folders(_exit_cleanup_folders)


def _remove_folders(folders: list[_ScratchFolder]) -> None:
    while folders:
        folders.pop().remove()


def _materialize_in_scope(
    scope: list[_ScratchFolder], rows: DataFrame, dense: bool = False
) -> DataFrame:
    scope.append(folder := _ScratchFolder(rows.sparkSession, "pinned"))
    rows.write.parquet(folder.uri, compression=DENSE_CODEC if dense else None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{Path(_get_local_temp_folder().name).as_posix()}"


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)
