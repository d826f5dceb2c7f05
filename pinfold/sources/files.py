"""File operations used by jobs, for any Hadoop-compatible file system."""

import threading
import uuid

from pyspark.sql import SparkSession

# Rename overwrites the destination on some file systems, so serialize publishing across this application's threads.
_PUBLISH_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def modified_at(self, path: str) -> int:
        """Return the path's modification time in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def size_bytes(self, path: str) -> int:
        """Return the size of a file, or the total size of all files in a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_draft(self, folder: str, text: str):
        fs, temp_path = self._locate(f"{folder}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if the path already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._write_draft(hadoop_path.getParent().toString(), text)
        with _PUBLISH_LOCK:
            is_published = not fs.exists(hadoop_path) and fs.rename(
                temp_path, hadoop_path
            )
        if not is_published:
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def try_writing(self, folder: str) -> None:
        """Create and delete an empty temporary file to fail fast on missing write permissions."""
        fs, _ = self._locate(folder)
        fs.delete(self._write_draft(folder, ""), False)
