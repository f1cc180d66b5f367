"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from tiermail.errors import StorageError

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """Hadoop FileSystem API wrapper for a path, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._root.getFileSystem(self._conf)

    def url(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.getFileStatus(self._root).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``StorageError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise StorageError(f"{self.path}/{name} was created by another writer")

    def name_text_files(self, extension: str) -> None:
        """Rename Spark's text output files, replacing ``.txt`` with ``extension``."""
        for name in self.names():
            target_path = self._child(name.replace(".txt", extension))
            if not self._fs.rename(self._child(name), target_path):
                raise StorageError(f"{self.path}/{name} could not be renamed")

    def parquet_columns(self) -> list[str] | None:
        """Return the columns of the first Parquet file at or under the path, or None if absent.

        Includes partition columns. Only one footer is read, so no Spark job is triggered.
        """
        prefix_length = len(self.url())
        files = self._fs.listFiles(self._root, True)
        while files.hasNext():
            status = files.next()
            segments = status.getPath().toString()[prefix_length:].split("/")
            if not any(seg.startswith(_HIDDEN_PREFIXES) for seg in segments):
                partition_columns = [
                    seg.partition("=")[0] for seg in segments[:-1] if "=" in seg
                ]
                return self._footer_columns(status) + partition_columns
        return None

    def _footer_columns(self, status) -> list[str]:
        file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )
        with closing(
            reader_cls.open(file_cls.fromStatus(status, self._conf), options)
        ) as reader:
            schema = reader.getFileMetaData().getSchema()
            return [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
