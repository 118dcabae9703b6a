"""A Parquet table with atomic commits, so a failed job cannot expose a partial write.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot overwrite a table
that the same job reads. Each write therefore goes to a new directory and then commits a small JSON
manifest listing the table's current directories. Files are never deleted; ``unused_folders`` lists
what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import bisect
import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from starhouse.functions.text import quote_identifier
from starhouse.session import PARQUET_CODEC
from starhouse.sources.files import Folder, escape_glob

# Write-audit-publish hook: validates written but uncommitted rows and raises to abort the commit.
Audit = Callable[[DataFrame], None]


class TableNotFoundError(LookupError):
    """Raised when a table was never created or has been dropped."""


class MicroBatch(NamedTuple):
    """One micro-batch of a named stream."""

    stream: str
    number: int


@dataclasses.dataclass(frozen=True)
class Manifest:
    """A table's schema, data directories and metadata as of one commit."""

    version: int = 0
    # Incremented whenever the data is discarded and streams writing to the table must start over.
    generation: int = 0
    columns: Mapping[str, str] = dataclasses.field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = dataclasses.field(default_factory=list)
    last_batches: Mapping[str, int] = dataclasses.field(default_factory=dict)
    # The surrogate key column and its high-water mark.
    key: str | None = None
    highest_key: int = 0
    # Custom metadata that a load records for subsequent loads.
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def emptied(self, **changes: object) -> Manifest:
        empty_state = {"folders": [], "last_batches": {}, "highest_key": 0, "notes": {}}
        return dataclasses.replace(
            self, generation=self.generation + 1, **{**empty_state, **changes}
        )

    def holds(self, batch: MicroBatch | None) -> bool:
        return batch is not None and self.last_batches.get(batch.stream) == batch.number


class Table:
    """A manifest-based Parquet table stored at ``path``.

    Writes return the number of rows written. Writes given a ``MicroBatch`` are idempotent: the
    batch ID is committed with the data, and the write is skipped if a restarted stream replays it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._listings = Folder(spark, f"{path}/_listings")

    def listing(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, which allows exponential search."""

        def is_missing(version: int) -> bool:
            return not self._listings.has(_manifest_filename(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return Manifest()
        return Manifest(
            **json.loads(self._listings.read_text(_manifest_filename(latest_version)))
        )

    def exists(self) -> bool:
        return bool(self.listing().columns)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        manifest = self._existing()
        return self._scan(manifest, manifest.folders)

    def follow(self) -> DataFrame:
        """Read the current snapshot of an unpartitioned table as a stream.

        To pick up later commits, periodically restart the query on a new stream; it resumes from
        its checkpoint. A rewrite re-emits its rows, so consumers must deduplicate.
        """
        manifest = self._existing()
        if manifest.partition_by:
            raise ValueError(
                f"The table at {self.path} is partitioned and cannot be followed."
            )
        committed_glob = (
            f"{escape_glob(self.path)}/{{{','.join(manifest.folders) or '_load='}}}"
        )
        reader = self.spark.readStream.schema(manifest.schema)
        return reader.parquet(committed_glob, recursiveFileLookup=True)

    def highest_key(self, key: str) -> int:
        """Return the high-water mark of ``key``, at least 0. A declared key needs no table scan."""
        manifest = self._existing()
        if manifest.key == key:
            return manifest.highest_key
        return max(self.read().agg(F.max(key)).first()[0] or 0, 0)

    def declare(
        self,
        schema: StructType,
        partition_by: str | None = None,
        key: str | None = None,
    ) -> Table:
        """Create an empty table with a fixed schema if it does not exist."""
        manifest = self.listing()
        if not manifest.columns:
            self._commit(
                manifest,
                columns=_column_types(schema),
                partition_by=partition_by,
                key=key,
            )
        return self

    def annotate(self, **notes: object) -> None:
        """Set custom metadata, which is retained until the table is truncated or replaced."""
        manifest = self._to_extend()
        self._commit(manifest, notes={**manifest.notes, **notes})

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        audit: Audit | None = None,
        **notes: object,
    ) -> int:
        """Overwrite the table's data, schema and custom metadata."""
        table_spec = {
            "columns": _column_types(df.schema),
            "partition_by": partition_by,
            "key": None,
        }
        return self._overwrite(
            df, self.listing().emptied(**table_spec, notes=notes), audit
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> int:
        """Apply ``transform`` and compact the table into one directory, keeping stream progress."""
        manifest = self._existing()
        return self._overwrite(transform(self.read()), manifest)

    def append(
        self, df: DataFrame, batch: MicroBatch | None = None, audit: Audit | None = None
    ) -> int:
        """Append rows by column name, creating the table with the schema of ``df`` if needed."""
        manifest = self._to_extend()
        if manifest.holds(batch):
            return 0
        if not manifest.columns:
            manifest = dataclasses.replace(manifest, columns=_column_types(df.schema))
        manifest, new_dirs, row_count = self._write(df, manifest, audit)
        self._commit(manifest, batch, folders=manifest.folders + new_dirs)
        return row_count

    def replace_partitions(
        self,
        df: DataFrame,
        also_empty: Iterable[int] = (),
        batch: MicroBatch | None = None,
        audit: Audit | None = None,
    ) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        The partitions in ``also_empty`` are cleared even if ``df`` has no rows for them.
        """
        if not self._existing().partition_by:
            raise ValueError(f"The table at {self.path} has no partitions.")
        manifest = self._to_extend()
        if manifest.holds(batch):
            return 0
        manifest, new_dirs, row_count = self._write(df, manifest, audit)
        replaced_partitions = {_parse_partition(data_dir) for data_dir in new_dirs}
        replaced_partitions.update(
            f"{manifest.partition_by}={value}" for value in also_empty
        )
        retained_dirs = [
            data_dir
            for data_dir in manifest.folders
            if _parse_partition(data_dir) not in replaced_partitions
        ]
        self._commit(manifest, batch, folders=retained_dirs + new_dirs)
        return row_count

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        manifest = self._existing()
        if (
            manifest.folders
            or manifest.last_batches
            or manifest.highest_key
            or manifest.notes
        ):
            self._commit(manifest.emptied())

    def drop(self) -> None:
        """Drop the table's rows and schema without deleting its files."""
        manifest = self.listing()
        if manifest.columns:
            self._commit(manifest.emptied(columns={}, partition_by=None, key=None))

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, which no new reader will open."""
        referenced_dirs = {
            data_dir.partition("/")[0] for data_dir in self.listing().folders
        }
        load_dirs = Folder(self.spark, self.path).names("_load=*")
        return [
            f"{self.path}/{load_dir}"
            for load_dir in load_dirs
            if load_dir not in referenced_dirs
        ]

    def _existing(self) -> Manifest:
        manifest = self.listing()
        if not manifest.columns:
            raise TableNotFoundError(f"There is no table at {self.path}.")
        return manifest

    def _to_extend(self) -> Manifest:
        """Return the base manifest for a write that preserves existing rows."""
        return self.listing()

    def _scan(self, manifest: Manifest, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return _conform_to_schema(
                self.spark.range(0).select(), manifest.columns
            ).limit(0)
        return (
            self.spark.read.schema(manifest.schema)
            .option("basePath", self.path)
            .parquet(
                *(escape_glob(f"{self.path}/{data_dir}") for data_dir in data_dirs)
            )
            .selectExpr(*map(quote_identifier, manifest.columns))
        )

    def _overwrite(
        self, df: DataFrame, manifest: Manifest, audit: Audit | None = None
    ) -> int:
        manifest, new_dirs, row_count = self._write(df, manifest, audit)
        self._commit(manifest, folders=new_dirs)
        return row_count

    def _write(
        self, df: DataFrame, manifest: Manifest, audit: Audit | None
    ) -> tuple[Manifest, list[str], int]:
        """Write uncommitted data; return the manifest to commit, new directories and row count."""
        load_dir = f"_load=g{manifest.generation}-v{manifest.version + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/{load_dir}"
        observation = Observation()
        metric_exprs = count("*").alias("rows"), F.max(manifest.key or lit(0)).alias(
            "highest"
        )
        _conform_to_schema(df, manifest.columns).observe(
            observation, *metric_exprs
        ).write.parquet(
            path, partitionBy=manifest.partition_by, compression=PARQUET_CODEC
        )
        metrics = observation.get
        new_dirs = [load_dir] if metrics["rows"] else []
        if manifest.partition_by:
            partitions = Folder(self.spark, path).names(f"{manifest.partition_by}=*")
            new_dirs = [f"{load_dir}/{partition}" for partition in partitions]
        if audit and new_dirs:
            audit(self._scan(manifest, new_dirs))
        max_key = max(manifest.highest_key, metrics["highest"] or 0)
        return (
            dataclasses.replace(manifest, highest_key=max_key),
            new_dirs,
            metrics["rows"],
        )

    def _commit(
        self, manifest: Manifest, batch: MicroBatch | None = None, **changes: object
    ) -> None:
        if batch:
            changes["last_batches"] = {
                **manifest.last_batches,
                batch.stream: batch.number,
            }
        new_manifest = dataclasses.replace(
            manifest, version=manifest.version + 1, **changes
        )
        manifest_json = json.dumps(dataclasses.asdict(new_manifest), indent=1)
        self._listings.create_text(
            _manifest_filename(new_manifest.version), manifest_json
        )


def _manifest_filename(version: int) -> str:
    return f"{version:010d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _parse_partition(data_dir: str) -> str:
    return data_dir.partition("/")[2]


def _conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Reorder and cast ``df`` to match the table schema, filling missing columns with nulls."""
    input_columns = set(df.columns)
    if unknown_columns := sorted(input_columns - set(column_types)):
        raise ValueError(f"The table has no column named {', '.join(unknown_columns)}.")
    exprs = {
        name: quote_identifier(name) if name in input_columns else "NULL"
        for name in column_types
    }
    casts = (
        f"CAST({exprs[c]} AS {dtype}) AS {quote_identifier(c)}"
        for c, dtype in column_types.items()
    )
    return df.selectExpr(*casts)
