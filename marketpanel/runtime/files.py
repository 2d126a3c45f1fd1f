"""Lightweight file operations on any file system Spark is configured for (HDFS, S3, local)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root_path).toString()

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def _name_of(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match ``pattern``."""
        return [
            self._name_of(status)
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return self._name_of(statuses[-1]) if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a new file; an existing one is never overwritten."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(self.path(new_name))


class OwnedFolder(Folder):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self.make()
        self._fs.deleteOnExit(self._at(""))
