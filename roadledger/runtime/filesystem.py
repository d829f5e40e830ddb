"""Manage small files and directories through the cluster's configured Hadoop FileSystem."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It doesn't have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(sc._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path, encoded as a URI."""
        return self._files.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str = "") -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` rather than overwrite the target."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))


class TemporaryFolder(Folder):
    """A directory created with a unique random name and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._files.delete(self._at(""), True)
        self._files.cancelDeleteOnExit(self._at(""))
