"""Row numbers, running totals, ranks and medians for groups too large for one task.

A window function processes each group in a single task. These operators instead range-partition
the rows evenly, process the partitions in parallel, and exchange only per-partition summary rows.
The partitions are checkpointed because their bounds come from sampling and must not change when a
task is retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    desc_nulls_first,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from starhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    spread,
    union_by_name,
)
from starhouse.session import materialize, get_shuffle_partitions

Order = Sequence[Column | str]

_MIN_COPIES_PER_CHUNK = 1000


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, as in SQL databases. Spark defaults to first."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort keys with nulls first, the reverse of ``ascending``."""
    return [desc_nulls_first(column) for column in columns]


def with_row_number(
    df: DataFrame, name: str, order: Order = (), start: int = 1
) -> DataFrame:
    """Prepend a column ``name`` of consecutive row numbers beginning at ``start``.

    If ``order`` has no ties, the numbers are independent of the input partitioning. If ``order``
    is omitted, rows are numbered in their existing partitions without a shuffle.
    """
    ordered = df.orderBy(*order) if order else df
    with_ids = materialize(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )
    # Collect one row per partition. The generated IDs are consecutive within a partition.
    partition_stats = sorted(
        with_ids.groupBy("_slice").agg(F.min("_tick"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = start
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_slice")
    ]
    return with_ids.select((col("_tick") + offset).alias(name), *df.columns)


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame within a group.

    ``rows`` selects the frame: preceding rows (``before``), preceding rows and the current row
    (``through``), or the whole group (``all``).
    """

    aggregate: Callable[[str], Column]
    value: Column
    rows: Literal["before", "through", "all"] = "through"


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group of ``keys``. ``order`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    ).withColumns({name: spec.value for name, spec in columns.items()})

    # In each partition, a group starts with a seed row that aggregates its other partitions.
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_partitions = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in columns.items()))
        .withColumns(
            {
                name: spec.aggregate(name).over(
                    all_partitions if spec.rows == "all" else preceding_partitions
                )
                for name, spec in columns.items()
            }
        )
        .withColumn("_leads", lit(True))
    )

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_last("_leads"), *order
    )

    def build_window_expr(name: str, spec: RunningAggregate) -> Column:
        frame = partition_window.rowsBetween(
            Window.unboundedPreceding, -1 if spec.rows == "before" else 0
        )
        return (first(name) if spec.rows == "all" else spec.aggregate(name)).over(frame)

    return (
        union_by_name([partitioned, seed_rows])
        .withColumns(
            {name: build_window_expr(name, spec) for name, spec in columns.items()}
        )
        .filter(col("_leads").isNull())
        .drop("_slice", "_leads")
    )


def value_positions(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the rows ``below``, ``at`` and ``above`` each distinct non-null value in each group."""
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("at"))
    )
    frequency = col("at")
    cumulative_count = col("_reached")
    with_totals = with_running_aggregates(
        value_counts,
        keys,
        [column],
        _reached=RunningAggregate(F.sum, frequency),
        _size=RunningAggregate(F.sum, frequency, "all"),
    )
    return with_totals.select(
        *keys,
        column,
        (cumulative_count - frequency).alias("below"),
        frequency,
        (col("_size") - cumulative_count).alias("above"),
    )


def with_positions(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the ``value_positions`` counts, which are null for null values. ``df`` is read twice."""
    return null_safe_join(
        df,
        broadcast_if_small(value_positions(df, keys, column)),
        [*keys, column],
        "left",
    )


def medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` and the count (``size``) of each group's non-null values."""
    below, above = col("below"), col("above")
    size = below + col("at") + above
    middle_values = value_positions(df, keys, column).filter(
        2 * greatest(below, above) <= size
    )
    return middle_values.groupBy(*keys).agg(
        avg(column).alias("median"), F.max(size).alias("size")
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_key_order: bool = False,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls rank lowest.

    Partial aggregation means each task emits only one row per key. With ``in_key_order``, tasks
    sort by the keys rather than their hash, which is slower but keeps adjacent keys together.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark uses a sort-based aggregate here, and a hash prefix makes most comparisons cheap.
    hash_prefix = [] if in_key_order else [xxhash64(*keys)]
    max_rows = df.groupBy(*hash_prefix, *keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_row")
    )
    return max_rows.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_k(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows by ``column`` descending, nulls first. Other columns break ties."""
    tie_breakers = (name for name in df.columns if name != column)
    return df.orderBy(*descending(column), *ascending(*tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= k)
    return top_rows.withColumn("place", col("place").cast("long"))


def repeat_rows(df: DataFrame, count_column: str, order: Order = ()) -> DataFrame:
    """Repeat each row the number of times in ``count_column``, sorted by ``order`` if given.

    Copies are shuffled as chunks and exploded afterwards, so a high count is spread across tasks.
    """
    # A row's chunks and a chunk's copies are both arrays. The square root keeps both small.
    chunk_size = greatest(ceil(sqrt(count_column)), lit(_MIN_COPIES_PER_CHUNK))
    chunk_starts = sequence(lit(0), col(count_column) - 1, chunk_size)
    chunks = df.filter(col(count_column) > 0).withColumn(
        "_chunk", explode(chunk_starts)
    )
    if order:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        chunks = chunks.repartitionByRange(
            num_partitions, *order, "_chunk"
        ).sortWithinPartitions(*order)
    else:
        chunks = spread(chunks, *chunks.columns)
    copies_in_chunk = least(col(count_column) - col("_chunk"), chunk_size).cast("int")
    exploded = chunks.withColumn(
        "_copy", explode(array_repeat(lit(True), copies_in_chunk))
    )
    return exploded.drop(count_column, "_chunk", "_copy")
