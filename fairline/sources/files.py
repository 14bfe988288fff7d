"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    path: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_globs(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark readers treat text such as ``[2]`` literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the folder's direct children sorted by name, or return [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileInfo(status.getPath().toString()) for status in fs.listStatus(hadoop_path)
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a UTF-8 file without reading the rest of the file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return next((line for line in lines if line.strip()), None)
    finally:
        reader.close()


def write_line(spark: SparkSession, path: str, line: str = "") -> None:
    """Create or overwrite a file with a single line."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{line}\n".encode()))
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
