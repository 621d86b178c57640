"""Read and write small metadata files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists in this directory."""
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        paths = (status.getPath().toString() for status in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        # Unlike on a local disk, a rename on HDFS fails if the target directory does not exist.
        self._fs.mkdirs(target_path.getParent())
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(temp_path, target_path):
            return
        self._fs.delete(temp_path, False)
        if self.has(name):
            raise FileExistsError(f"another writer has created {self.path}/{name}")
        raise OSError(f"the file system refused to create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named directory under `parent`, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)
