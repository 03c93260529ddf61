"""Small-file I/O and directory listings on any Hadoop file system configured in Spark."""

from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: "Location") -> bool:
        """Rename this file unless ``target`` exists, and return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def make_temporary_folder(self) -> Callable[[], bool]:
        """Create this directory, which must not exist, and mark it for deletion on JVM exit.

        Return a cleanup callback that can be used to delete it earlier.
        """
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        return lambda: self._system.delete(self._path, True)
