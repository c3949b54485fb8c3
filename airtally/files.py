"""Small-file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        # Fetch the listing as a single string to avoid several JVM calls per entry.
        listing = self._sequence(
            self._paths_of(self._system.listStatus(path))
        ).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def stamps(self, pattern: str) -> dict[str, tuple[int, int]]:
        """Return (size, modification time) by file path for a glob, recursing into folders."""
        file_stats = {}
        entries = list(self._system.globStatus(self._path(pattern)) or [])
        while entries:
            entry = entries.pop()
            if entry.isDirectory():
                entries += self._system.listStatus(entry.getPath())
            else:
                file_stats[entry.getPath().toString()] = (
                    entry.getLen(),
                    entry.getModificationTime(),
                )
        return file_stats

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist yet."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._system.setTimes(self._path(path), epoch_ms, -1)

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept folders and globs."""
    if not FileSystem(spark, path).is_file(path):
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"
