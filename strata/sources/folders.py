"""File system operations used by tables, for any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder in a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._fs.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def names(self, pattern: str, levels: int = 1) -> list[str]:
        """List the last `levels` components of each path under this folder that matches a glob."""
        statuses = self._fs.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Join the paths in the JVM, because fetching each one takes several Py4J round trips.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        lines = path_seq.mkString("\n").split("\n")
        return sorted("/".join(line.split("/")[-levels:]) for line in lines)

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If the target was created after the check above, Hadoop moves the source inside it.
        if (target / self._path.getName()).exists():
            raise FileExistsError(f"{target.path} was written by another job")


class StagingFolder(Location):
    """A hidden staging folder under `parent`. Spark readers ignore it until it is renamed."""

    def __init__(self, parent: Location):
        super().__init__(parent._spark, f"{parent.path}/_draft-{uuid.uuid4().hex}")

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        """Delete the staging folder and any uncommitted files."""
        self._fs.delete(self._path, True)
