"""Minimal file system utilities for any storage that Spark can access."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path in a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{child}")

    def uri(self) -> str:
        """Return the fully qualified URI, for APIs that treat a path without a scheme as local."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if this is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this directory matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str, temp_path: "SharedPath") -> None:
        """Create this file atomically by writing to `temp_path` and renaming it."""
        temp_path.create(text.encode())
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename a file or directory, failing if `target` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target} was written by someone else")
