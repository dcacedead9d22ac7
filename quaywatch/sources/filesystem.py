"""Path, file size and small-file utilities built on the Hadoop FileSystem API (local, HDFS, object stores)."""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob_path(path: str) -> str:
    """Escape glob characters in a path, because Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def escape_glob_paths(paths: str | Sequence[str]) -> list[str]:
    """Apply :func:`escape_glob_path` to one or more paths."""
    return [
        escape_glob_path(path)
        for path in ([paths] if isinstance(paths, str) else paths)
    ]


def get_small_input_bytes(df: DataFrame, bytes_per_core: int) -> int | None:
    """Return the total size of the input files if the input is small, otherwise None.

    A small input has at least one file, fewer files than cores and less than ``bytes_per_core`` bytes per core.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return None
    paths = (
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
        for file in files
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    total_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return total_bytes if total_bytes < num_cores * bytes_per_core else None


class Folder:
    """Hadoop FileSystem wrapper for accessing a folder's entries by name."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._hadoop_path(self._path, name)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def change_suffix(self, old: str, new: str) -> None:
        """Replace the file suffix ``old`` with ``new`` so that Spark's output file names match their actual format."""
        for name in self.names():
            if name.endswith(old) and not self._fs.rename(
                self._entry(name), self._entry(name.removesuffix(old) + new)
            ):
                raise OSError(f"could not rename {name} in {self._path}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, name: str, text: str) -> bool:
        """Atomically create a small file by renaming a temporary file. Return False if ``name`` already exists."""
        temp_path = self._entry(f"{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._fs.rename(temp_path, self._entry(name)):
            return True
        if not self.has(name):
            raise OSError(f"could not create {name} in {self._path}")
        return False
