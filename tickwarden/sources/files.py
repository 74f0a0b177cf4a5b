"""File operations missing from the DataFrame API, for any file system that Spark can access."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Names are relative to it; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._locate().getFileSystem(self._settings)

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._locate()).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        # Write the temp file next to its target, since HDFS cannot rename into a missing directory.
        temp_name = posixpath.join(
            posixpath.dirname(name), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file to its final name, overwriting any existing file."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._locate(staged_name), self._locate(name), options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subdirectory, which is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._locate(name), True)

    def _glob(self, pattern: str):
        return self._system.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")
