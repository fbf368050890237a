"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._hadoop("Path")(str(path))
        self._fs = hadoop_path.getFileSystem(self._settings)
        self._path = self._fs.makeQualified(hadoop_path)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop("Path")(self._path.getParent(), f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        no_overwrite_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        file_context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), self._settings
        )
        try:
            file_context.rename(temp_path, self._path, no_overwrite_options)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(str(self)) from error
            raise


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
