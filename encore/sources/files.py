"""Folders and small files on whatever file system a path names, through Spark's own Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """File operations on the driver; none of them reads or moves table data."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        found = self._hadoop.fs.Path(path)
        return found.getFileSystem(self._conf), found

    def exists(self, path: str) -> bool:
        system, found = self._at(path)
        return system.exists(found)

    def is_file(self, path: str) -> bool:
        system, found = self._at(path)
        return system.exists(found) and system.getFileStatus(found).isFile()

    def names(self, folder: str) -> list[str]:
        """What lies in a folder; nothing if it doesn't exist."""
        system, found = self._at(folder)
        return sorted(s.getPath().getName() for s in system.listStatus(found)) if system.exists(found) else []

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files below a folder."""
        system, found = self._at(path)
        return system.getContentSummary(found).getLength()

    def complete(self, table: str) -> bool:
        """Whether Spark wrote the table at this path to its end."""
        return self.exists(f"{table}/_SUCCESS")

    def write_text(self, path: str, text: str) -> None:
        """Creates a file that is there as a whole or not at all."""
        system, found = self._at(path)
        _, unfinished = self._at(f"{path}.unfinished")
        out = system.create(unfinished, True)
        out.write(text.encode())
        out.close()
        if not system.rename(unfinished, found):
            raise FileExistsError(path)

    def read_text(self, path: str) -> str:
        system, found = self._at(path)
        stream = system.open(found)
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()
