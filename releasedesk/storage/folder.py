"""Folder operations on any file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object store path. This class handles only metadata and small marker files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, using the cluster's default file system if the path has no scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def create_until_exit(self) -> None:
        """If the folder does not exist, create it and mark it for deletion on JVM exit."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current job."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of the ``column=value`` partitions directly under this folder."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(
            name.removeprefix(f"{column}=")
            for name in names
            if name.startswith(f"{column}=")
        )

    def rename(self, target: Folder) -> None:
        """Move this path to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def built_aside(self) -> Iterator[Folder]:
        """Yield a staging folder and rename it to this path on success, so partial output is never visible."""
        staging_folder = Folder(
            self.spark, f"{self.path.rstrip('/')}.draft-{uuid4().hex}"
        )
        yield staging_folder
        staging_folder.rename(self)

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_file = self / f"_draft-{uuid4().hex}"
        file_system, path = staging_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_file.rename(self / name)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
