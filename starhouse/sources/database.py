"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, when

from starhouse.operators.ordering import with_row_number
from starhouse.session import is_local_mode

SETTINGS_PREFIX = "spark.starhouse.jdbc."

# Uppercase because databases case-fold unquoted identifiers differently but preserve quoted ones.
ROW_NUMBER_COLUMN = "LOAD_ROW"


class DatabaseNotConfiguredError(LookupError):
    """Raised when the session has no JDBC URL configured."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties (such as ``user``) and a connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    name_quote: str = '"'

    @classmethod
    def from_settings(cls, spark: SparkSession, or_in_memory: bool = False) -> Database:
        """Return the database configured by the session's ``spark.starhouse.jdbc.url``.

        Other settings with that prefix, such as ``user`` and ``password``, become connection
        properties. If no URL is set, ``or_in_memory`` falls back to a new in-memory Derby database.
        That database is visible only to this process, so a cluster always requires a URL.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if url := properties.pop("url", None):
            return cls(url, properties)
        if or_in_memory and is_local_mode(spark):
            return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
        raise DatabaseNotConfiguredError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors reach."
        )

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite the table with ``df`` plus a row number column.

        A task that fails just after committing is retried and inserts its rows twice. The row
        number lets ``read`` deduplicate retried inserts while preserving duplicates in the source
        data, and partition the read evenly.
        """
        self._write(with_row_number(df, ROW_NUMBER_COLUMN), table, "overwrite")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows by column name, creating the table if needed. Delivery is at-least-once."""
        self._write(df, table, "append")

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``split_by``, including nulls.

        A table written by ``replace`` is partitioned on its row number by default. Any other table
        is read over a single connection unless ``split_by`` is given.
        """
        properties = {"fetchsize": "10000", **self.properties}
        df = spark.read.jdbc(self.url, table, properties=properties)
        has_row_number = ROW_NUMBER_COLUMN in df.columns
        split_by = split_by or (ROW_NUMBER_COLUMN if has_row_number else None)
        if split_by:
            quoted_column = f"{self.name_quote}{split_by}{self.name_quote}"
            bounds_query = f"(SELECT MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}) bounds"
            lower_bound, upper_bound = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower_bound is not None:
                df = spark.read.jdbc(
                    self.url,
                    table,
                    split_by,
                    lower_bound,
                    upper_bound + 1,
                    self.connections,
                    properties=properties,
                )
        if not has_row_number:
            return df
        # Appended rows have no row number, so give each a unique ID to survive deduplication.
        appended_row_id = when(
            df[ROW_NUMBER_COLUMN].isNull(), monotonically_increasing_id()
        )
        return (
            df.withColumn("_appended", appended_row_id)
            .distinct()
            .drop(ROW_NUMBER_COLUMN, "_appended")
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.write.jdbc(self.url, table, mode, properties)
