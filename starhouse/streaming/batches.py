"""Shared streaming utilities: sources, deduplication and micro-batch execution."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from starhouse.session import (
    PARQUET_CODEC,
    ROCKSDB_STATE_STORE_SETTINGS,
    materialize_to_parquet,
    new_scratch_path,
)
from starhouse.sources.table import MicroBatch, Table

_SETTINGS_LOCK = threading.Lock()


def replay_as_stream(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame in about ``batches`` micro-batches, for backfills and dry runs."""
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    # Write each batch separately: partitionBy("wave") would buffer and sort each task's whole input.
    round_robin_index = monotonically_increasing_id() % batches
    batched_df = materialize_to_parquet(df.withColumn("wave", round_robin_index))
    for batch_index in range(batches):
        batch_df = batched_df.filter(col("wave") == batch_index).drop("wave")
        batch_df.write.parquet(
            f"{replay_dir}/wave={batch_index}", compression=PARQUET_CODEC
        )
    written_df = spark.read.schema(df.schema).parquet(replay_dir)
    file_count = written_df.select("_metadata.file_path").distinct().count()
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", max(math.ceil(file_count / batches), 1))
        .parquet(replay_dir, recursiveFileLookup=True)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first micro-batch, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation collapses them before the shuffle. ``current_timestamp`` is constant within a
    micro-batch, so a row is new if its earliest and latest timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen_at", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen_at") == F.max("_seen_at")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start(
    table: Table,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, calling ``write_batch`` on each micro-batch.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; without one it stops after
    processing the available data. A restart may replay the last batch, so ``write_batch`` must be
    idempotent. The query starts from a new checkpoint if the target ``table`` has since been
    truncated or replaced. State is kept in RocksDB unless the session sets another state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    stream_id = f"{name}-{table.listing().generation}"
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda df, batch_id: write_batch(df, MicroBatch(stream_id, batch_id))
            )
            .option("checkpointLocation", f"{table.path}/_streams/{stream_id}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset RocksDB settings. A query retains the settings it starts with."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key
            for key in ROCKSDB_STATE_STORE_SETTINGS
            if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
