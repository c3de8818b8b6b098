"""File utilities for any file system accessible to the Spark session."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def without_wildcards(path: str) -> str:
    """Escape glob characters. Spark treats paths as glob patterns on read but as literals on write."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self._system.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named folder under ``parent``. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
