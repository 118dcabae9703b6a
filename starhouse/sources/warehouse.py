"""A warehouse of layered tables stored under one location and queryable by name in SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starhouse.schemas import StarTable
from starhouse.session import new_scratch_path
from starhouse.sources.amendments import MergeOnReadTable
from starhouse.sources.files import Folder

# Raw data, cleaned data, star schemas, rejected rows and reporting datasets, respectively.
LAYERS = ("landing", "staging", "dwh", "quarantine", "marts")

_TABLE_NAME_PATTERN = re.compile(rf"({'|'.join(LAYERS)})\.([a-z][a-z0-9_]*)")


class Warehouse:
    """Tables named ``layer.table``. All state lives at the location, so any session can open it.

    A warehouse holds one star schema. Use separate locations for the education and cross-domain
    star schemas.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = Folder(spark, str(location)).absolute_path()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse under the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> MergeOnReadTable:
        name_match = _TABLE_NAME_PATTERN.fullmatch(name)
        if not name_match:
            raise ValueError(
                f"{name!r} is not of the form layer.table with a layer in {LAYERS}."
            )
        return MergeOnReadTable(
            self.spark, f"{self.location}/{name_match[1]}/{name_match[2]}"
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def declare(self, star_table: StarTable) -> MergeOnReadTable:
        """Return the table for a dimension or fact definition, creating it if it does not exist."""
        table = self.table(star_table.name)
        key = star_table.key if len(star_table.primary_key) == 1 else None
        table.declare(star_table.schema, star_table.partition_by, key)
        return table

    def table_names(self, layers: Iterable[str] = LAYERS) -> list[str]:
        return [
            name for name in self._names_ever_used(layers) if self.table(name).exists()
        ]

    def reset(self, layers: Iterable[str] = LAYERS) -> None:
        """Drop every table in ``layers`` for a clean rebuild. Unrelated files are not affected."""
        for name in self._names_ever_used(layers):
            self.table(name).drop()

    def unused_folders(self) -> list[str]:
        """List directories a retention job can delete once all loads and older queries finish."""
        tables = map(self.table, self._names_ever_used(LAYERS))
        return [path for table in tables for path in table.unused_folders()]

    def publish(self, prefix: str = "") -> None:
        """Register each table's current snapshot in this session as the view ``layer_table``.

        The views are temporary, so nothing is left in a shared catalog. ``prefix`` is prepended to
        the view names so that one query can use two warehouses.
        """
        for name in self._names_ever_used(LAYERS):
            table = self.table(name)
            view_name = prefix + name.replace(".", "_")
            if table.exists():
                table.read().createOrReplaceTempView(view_name)
            else:
                self.spark.catalog.dropTempView(view_name)

    def in_own_session(self) -> Warehouse:
        """Open this warehouse in an isolated session with the same settings and only its views."""
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(name, value)
        isolated_warehouse = Warehouse(session, self.location)
        isolated_warehouse.publish()
        return isolated_warehouse

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run ad hoc SQL against current table snapshots, exposed as views like ``dwh_dim_lga``.

        ``:name`` markers are bound from ``parameters``. The views are scoped to this statement.
        """
        return self.in_own_session().spark.sql(statement, args=dict(parameters or {}))

    def _names_ever_used(self, layers: Iterable[str]) -> list[str]:
        names = (
            f"{layer}.{entry}"
            for layer in layers
            for entry in Folder(self.spark, f"{self.location}/{layer}").names("*")
        )
        return [name for name in names if _TABLE_NAME_PATTERN.fullmatch(name)]
