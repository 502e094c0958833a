"""File listing and small-file I/O on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Path arguments are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.root).getFileSystem(hadoop_conf)
        self._created = False

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def uri(self, name: str = "") -> str:
        """Return a fully qualified URI, valid regardless of a session's working directory and default file system."""
        return self._file_system.makeQualified(self._locate(name)).toString()

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._file_system.globStatus(self._locate(pattern)) or ())

    def names(self, pattern: str) -> list[str]:
        """List the base names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._locate(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def files(self) -> list[str]:
        """List files recursively, excluding those that Spark treats as hidden or still being written."""
        if not self.exists():
            raise FileNotFoundError(self.root)
        file_uris = self._spark.read.load(
            self.root, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
        root_path = self._file_system.makeQualified(self._locate("")).toUri().getPath()
        return sorted(
            unquote(urlsplit(uri).path).removeprefix(f"{root_path}/")
            for uri in file_uris
        )

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._locate(name)
        ):
            raise FileExistsError(self.path(name))

    def create(self, until_exit: bool = False) -> None:
        """Create the folder, which must not exist yet. With `until_exit`, delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.root)
        self._created = self._file_system.mkdirs(self._locate(""))
        if self._created and until_exit:
            self._file_system.deleteOnExit(self._locate(""))

    def remove_if_created(self) -> None:
        """Delete the folder recursively, but only if this instance created it."""
        if self._created:
            self._file_system.delete(self._locate(""), True)
            self._created = False

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
