"""Helpers for small control files and folder listings on any Hadoop-compatible file system."""

import json
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._path(path))

    def first_match(self, pattern: str) -> str | None:
        """Return the first path matching a glob pattern, or None if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[0].getPath().toString() if matches else None

    def holds_only(self, folder: str, pattern: str) -> bool:
        """Return whether the path is missing or is a folder whose entries all match `pattern`."""
        if not self.exists(folder):
            return True
        entries = self._system.listStatus(self._path(folder))
        return len(entries) == len(
            self._system.globStatus(self._path(f"{folder}/{pattern}")) or []
        )

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder created by `make_temporary_folder`; raise `PermissionError` otherwise."""
        if not self._system.cancelDeleteOnExit(self._path(path)):
            raise PermissionError(f"{path} is no temporary folder of this application")
        self._system.delete(self._path(path), True)

    def read_json(self, path: str) -> Any | None:
        """Return the last value fully written by `write_json`, or None if the file is missing."""
        if not self.exists(path):
            return None
        try:
            return json.loads(self._read_bytes(path))
        except (ValueError, Py4JJavaError):
            return json.loads(self._read_bytes(f"{path}.spare"))

    def write_json(self, path: str, content: Any) -> None:
        """Write a small JSON file, first writing a backup copy to recover from a partial write.

        Write-then-rename is not safe here because renames are not atomic on object stores.
        """
        for target in (f"{path}.spare", path):
            with closing(self._system.create(self._path(target), True)) as stream:
                stream.write(json.dumps(content, indent=1).encode())

    def _read_bytes(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes()


def parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without starting a Spark job."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
