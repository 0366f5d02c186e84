"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._files = root.getFileSystem(sc._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def resolve(self, name: str) -> str:
        """Return the full URI of `name`. A full URI is returned unchanged."""
        return self._path(name).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total bytes in a file or folder, which may be on another file system."""
        path = self._path(name)
        return (
            path.getFileSystem(self._files.getConf())
            .getContentSummary(path)
            .getLength()
        )

    def file_version(self, name: str) -> str | None:
        """Return a size and mtime fingerprint to detect overwrites, or None if not a file."""
        if not self._files.isFile(self._path(name)):
            return None
        status = self._files.getFileStatus(self._path(name))
        return f"{status.getLen()}@{status.getModificationTime()}"

    def first_file(self, name: str) -> str | None:
        """Return `name` if it is a file, otherwise the first non-hidden file under it, or None."""
        if self._files.isFile(self._path(name)):
            return name
        candidates = (
            self.first_file(f"{name}/{child}") for child in self.children(name)
        )
        return next(filter(None, candidates), None)

    def children(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, excluding hidden ones as Spark does."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )
        return sorted(child for child in entries if not child.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. It must not already exist."""
        temp_path = f"_drafts/{uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._move(temp_path, name)

    def _move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target exists."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), destination
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(
                f"cannot move {self.resolve(source)} to {self.resolve(target)}"
            )

    def _path(self, name: str):
        return self._path_class(self.uri, name)
