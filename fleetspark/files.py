"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFiles:
    """Read and write small files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names_in(self, directory: str) -> list[str]:
        fs, path = self._resolve(directory)
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def stamps(self, uris: Iterable[str]) -> dict[str, str]:
        """Map each file URI to a fingerprint of its size and modification time. Each directory is listed once."""
        listings, fingerprints = {}, {}
        for uri in uris:
            directory, _, name = unquote(uri).rpartition("/")
            if directory not in listings:
                fs, path = self._resolve(directory)
                listings[directory] = {
                    status.getPath().getName(): status for status in fs.listStatus(path)
                }
            status = listings[directory][name]
            fingerprints[uri] = f"{status.getLen()}@{status.getModificationTime()}"
        return fingerprints

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, location: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._resolve(location)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path


class TemporaryFolder:
    """A new, uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._path = HadoopFiles(spark)._resolve(self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
