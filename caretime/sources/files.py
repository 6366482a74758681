"""Read and write small files on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A folder on HDFS, an object store or a local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of this folder."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """List the names of this folder's files and subfolders."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child("*"))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another application"
            )

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)


class ScratchFolder(SharedFolder):
    """A new, uniquely named folder. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.name = f"caretime-{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
