"""Merge-on-read table updates, with a write cost proportional to the number of changed rows.

Parquet files are immutable, so upserts and deletes go to a small change log (the amendments table)
that is merged with the base table at read time. ``rewrite`` compacts it into the base table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starhouse.operators.joins import (
    null_safe_join,
    union_by_name,
    anti_join_large_left,
)
from starhouse.sources.table import Audit, Manifest, Table


class MergeOnReadTable(Table):
    """A table that supports upserts and deletes by key."""

    def amend(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        audit: Audit | None = None,
    ) -> int:
        """Upsert ``updates_df``, replacing all rows with matching keys.

        Keys in ``removed`` are deleted unless they also appear in ``updates_df``.
        """
        if self._amended_keys() not in (None, list(keys)):
            self.rewrite()
        change_log = self._amendments
        if self._amended_keys() is None:
            schema = super().read().schema.toNullable()
            schema.add("_version", "long").add("_gone", "boolean")
            change_log.drop()
            change_log.declare(schema).annotate(
                keys=list(keys), amends=self.listing().version
            )

        tombstone_dfs = (
            [] if removed is None else [removed.select(*keys, lit(True).alias("_gone"))]
        )
        changes_df = union_by_name([updates_df, *tombstone_dfs]).withColumn(
            "_version", lit(change_log.listing().version)
        )
        return change_log.append(
            changes_df, audit=audit and (lambda df: audit(_drop_tombstones(df)))
        )

    def read(self) -> DataFrame:
        keys, base_df = self._amended_keys(), super().read()
        if keys is None:
            return base_df
        changes_df = self._amendments.read()
        unchanged_df = anti_join_large_left(base_df, changes_df, keys)
        if len(self._amendments.listing().folders) > 1:
            latest_versions_df = changes_df.groupBy(*keys).agg(
                F.max("_version").alias("_version")
            )
            changes_df = null_safe_join(
                changes_df, latest_versions_df, [*keys, "_version"], "left_semi"
            )
        return unchanged_df.unionByName(_drop_tombstones(changes_df))

    def follow(self) -> DataFrame:
        if self._amended_keys() is not None:
            raise ValueError(
                f"The table at {self.path} has amendments and cannot be followed."
            )
        return super().follow()

    def truncate(self) -> None:
        if self._amended_keys() is not None:
            self._commit(self.listing().emptied())
        super().truncate()

    def _to_extend(self) -> Manifest:
        if self._amended_keys() is not None:
            self.rewrite()
        return self.listing()

    @property
    def _amendments(self) -> Table:
        return Table(self.spark, f"{self.path}/amendments")

    def _amended_keys(self) -> list[str] | None:
        """Return the active change log's merge keys, or None.

        Committing a new version of the base table invalidates the change log.
        """
        metadata = self._amendments.listing().notes
        return (
            metadata["keys"]
            if metadata and metadata["amends"] == self.listing().version
            else None
        )

    def unused_folders(self) -> list[str]:
        change_log = self._amendments
        stale_dirs = [] if self._amended_keys() else change_log.listing().folders
        stale_paths = [f"{change_log.path}/{data_dir}" for data_dir in stale_dirs]
        return super().unused_folders() + change_log.unused_folders() + stale_paths


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(col("_gone").isNull()).drop("_version", "_gone")
