"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so the catalog won't resolve it against the warehouse."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in a folder, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller created in this run."""
        self._system.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")


class TempFolder(HadoopFileSystem):
    """A randomly named temporary folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/shopcensus-{uuid4().hex}"
        self._made = self._path(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def free(self) -> None:
        self.remove(self.path)
        self._system.cancelDeleteOnExit(self._made)
