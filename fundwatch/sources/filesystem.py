"""Small-file I/O and directory listing on any file system that Spark is configured to access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory to `new_path`, which must not already exist."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)


class ScratchFolder(FileSystem):
    """A uniquely named temporary directory at `location`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.location = f"{parent}/scratch-{uuid4().hex}"
        self.make_folder(self.location)
        self._hadoop.deleteOnExit(self._path(self.location))

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._hadoop.delete(self._path(self.location), True)
        self._hadoop.cancelDeleteOnExit(self._path(self.location))
