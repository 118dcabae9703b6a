"""Joins that keep tasks balanced when the join keys are skewed."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from starhouse.session import materialize_with_metric, get_shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
# Well below a task's capacity, so that each task gets several salt buckets and the load evens out.
JOINED_ROWS_PER_PARTITION = 50_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**21


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on key columns of the same name, using null-safe equality.

    Also use this to join a group's aggregate back to its rows. A plain equi-join would reuse the
    aggregate's partitioning, and adaptive query execution (AQE) only splits a hot key across tasks
    when both sides come directly from a shuffle, as they do here.
    """
    right_aliases = {key: f"_their_{key}" for key in keys}
    predicates = (
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    condition = functools.reduce(operator.and_, predicates)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its size is at most ``max_bytes``.

    AQE would only know the size after shuffling the other side of the join.
    """
    return _with_join_hint(*_materialize_with_size(df), max_bytes)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows of a large ``left`` whose keys are in ``right``, using null-safe equality.

    Nothing is shuffled for the join if those keys fit in ``max_bytes``, else only likely matches.
    """
    right_keys, size = _materialize_with_size(right.select(*keys).distinct())
    if size > max_bytes:
        left, _ = _split_by_bloom_filter(left, right_keys)
    return null_safe_join(
        left, _with_join_hint(right_keys, size, max_bytes), keys, "left_semi"
    )


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``left`` for a join, keeping the ``semi_join`` rows plus some false positives.

    ``left`` is not shuffled, and rows with equal keys are either all kept or all dropped.
    """
    return _split_by_bloom_filter(left, right.select(*keys))[0]


def anti_join_large_left(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``left`` whose keys are not in ``right``, using null-safe equality.

    ``left`` is scanned twice, and only its rows that may have a match are shuffled.
    """
    right_keys = right.select(*keys)
    candidates, unmatched = _split_by_bloom_filter(left, right_keys)
    return unmatched.unionByName(
        null_safe_join(candidates, right_keys.distinct(), keys, "left_anti")
    )


def anti_join_large_right(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows of ``left`` whose keys are not in a large ``right``, using null-safe equality.

    A plain anti join would shuffle all of ``right``. If ``left`` fits in ``max_bytes``, a broadcast
    semi join first filters ``right`` to the matching rows without a shuffle.
    """
    materialized_left, size = _materialize_with_size(left)
    if size <= max_bytes:
        right = null_safe_join(right, broadcast(materialized_left), keys, "left_semi")
    return null_safe_join(materialized_left, right, keys, "left_anti")


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that fans out rows.

    Spark would optimize away a repartition on columns the data is already partitioned by, then
    coalesce the small partitions. Repartitioning on their hash prevents this.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), xxhash64(*columns))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_part: int = JOINED_ROWS_PER_PARTITION,
) -> DataFrame:
    """Run a many-to-many ``null_safe_join``, salting hot keys to split their output across tasks.

    AQE sizes tasks by their input, which ignores fan-out, so each key's output is counted first.
    A key that yields more than ``rows_per_part`` rows is salted: its larger side is split into as
    many buckets as needed, and its smaller side is replicated to every bucket.
    """
    hot_keys, size = _materialize_with_size(_hot_keys(left, right, key, rows_per_part))
    if size == 0:
        return null_safe_join(left, right, [key])

    hot_keys = _with_join_hint(hot_keys, size, BROADCAST_THRESHOLD_BYTES)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_left = _salt(left, hot_keys, key, "left").repartition(
        num_partitions, "_route"
    )
    salted_right = _salt(right, hot_keys, key, "right").repartition(
        num_partitions, "_route"
    )
    return salted_left.join(salted_right.drop(key).hint("merge"), "_route").drop(
        "_route"
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on the columns of ``keys_df``.

    The Bloom filter has a bounded size, so it can always be broadcast.
    """
    # Equal values only have the same hash if they have the same type.
    common_schema = df.select(*keys_df.columns).union(keys_df).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = functools.reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_mask")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = coalesce("_mask", lit(0)).bitwiseAND(key_mask) == key_mask
    return tuple(
        joined.filter(predicate).drop("_word", "_mask")
        for predicate in (may_match, ~may_match)
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated size in bytes."""
    materialized, size = materialize_with_metric(
        df, F.sum(octet_length(to_json(struct("*"))))
    )
    return materialized, size or 0


def _with_join_hint(df: DataFrame, size: int, max_bytes: int) -> DataFrame:
    return df.hint("broadcast" if size <= max_bytes else "merge")


def _hot_keys(
    left: DataFrame, right: DataFrame, key: str, rows_per_part: int
) -> DataFrame:
    """Return the keys to salt, with their bucket count (``_parts``) and larger side (``_longer``)."""
    tagged_keys = union_by_name(
        [
            left.select(key, lit(1).alias("_left")),
            right.select(key, lit(1).alias("_right")),
        ]
    )
    left_count = count("_left")
    right_count = count("_right")
    required_buckets = ceil(left_count / rows_per_part * right_count)
    # A few buckets per task balance the load; more would only replicate the smaller side further.
    max_buckets = lit(8 * get_shuffle_partitions(left.sparkSession))
    return (
        tagged_keys.groupBy(key)
        .agg(
            least(required_buckets, max_buckets).alias("_parts"),
            when(left_count >= right_count, "left").otherwise("right").alias("_longer"),
        )
        .filter(col("_parts") > 1)
    )


def _salt(df: DataFrame, hot_keys: DataFrame, key: str, side: str) -> DataFrame:
    num_buckets = coalesce("_parts", lit(1))
    # Hash the partition id too, since row content alone would put all duplicates in one bucket.
    bucket = pmod(xxhash64("_origin", *df.columns), num_buckets)
    salts = when(col("_longer") == side, array(bucket)).otherwise(
        sequence(lit(0), num_buckets - 1)
    )
    return (
        null_safe_join(
            df.withColumn("_origin", spark_partition_id()), hot_keys, [key], "left"
        )
        .withColumn("_salt", explode(salts))
        .select(*df.columns, struct(key, "_salt").alias("_route"))
    )
