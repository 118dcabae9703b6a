"""File utilities for any Hadoop-compatible file system.

PySpark has no public API for these operations, so this is the only module to call Hadoop directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

# Spark's placeholder for a null or empty value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_HIDDEN_FILE_PATTERN = re.compile(r"(?!.*\.crc$|_SUCCESS$)(?:\..*|_[^=]*)", re.DOTALL)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self.path, name))

    def hidden_entries(self) -> list[str]:
        """List the hidden entries, which Spark's readers skip, at or under this path or glob.

        Empty files and Spark's own ``_SUCCESS`` and ``.crc`` files are excluded.
        """
        hidden_names, level_glob = [], self.path
        statuses = self._system.globStatus(self._hadoop_path(level_glob)) or ()
        while self._system.globStatus(self._hadoop_path(level_glob)):
            candidates = (
                status for status in statuses if status.isDirectory() or status.getLen()
            )
            hidden_names += filter(
                _HIDDEN_FILE_PATTERN.fullmatch,
                (status.getPath().getName() for status in candidates),
            )
            statuses = (
                self._system.globStatus(self._hadoop_path(f"{level_glob}/[_.]*")) or ()
            )
            level_glob += "/*"
        return hidden_names

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self.path, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._hadoop_path(self.path, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer has already made {self.path}/{name}."
            )

    def _matches(self, pattern: str) -> Sequence[Any]:
        glob_path = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._system.globStatus(glob_path) or ()
