"""Folders of binary files that executors write and read directly.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those
rows as the folder's manifest, and readers open only the files it lists. Files left by failed,
retried or speculative attempts are therefore never read, and a folder without a manifest has no
committed output.
"""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder

MANIFEST_FILE = "manifest.parquet"


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the full URI of `path`. Raise `FileExistsError` if it already has committed output."""
    folder = Folder(spark, path)
    if folder.children(MANIFEST_FILE):
        raise FileExistsError(f"{folder.uri} already holds a result")
    return folder.uri


def create_file(folder_uri: str, index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its name and output stream.

    Must be called inside a Spark task. File names sort by partition id.
    """
    name = (
        f"{TaskContext.get().partitionId():010d}-{index:05d}-{uuid4().hex[:16]}{suffix}"
    )
    filesystem, path = _resolve_filesystem(folder_uri)
    filesystem.create_dir(path)
    return name, filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in the folder for random-access reads."""
    filesystem, path = _resolve_filesystem(folder_uri)
    return filesystem.open_input_file(f"{path}/{name}")


def commit_manifest(manifest_df: DataFrame, folder_uri: str) -> DataFrame:
    """Write the manifest, one row per file, and return the stored rows.

    `folder_uri` should come from `resolve_output_folder`.
    """
    manifest_df.write.mode("append").parquet(f"{folder_uri}/{MANIFEST_FILE}")
    return manifest_df.sparkSession.read.parquet(f"{folder_uri}/{MANIFEST_FILE}")


def load_manifest(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the folder's full URI and its manifest, repartitioned evenly across tasks."""
    uri = Folder(spark, path).uri
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return uri, spark.read.parquet(f"{uri}/{MANIFEST_FILE}").repartition(num_partitions)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe="/:@")
    )
