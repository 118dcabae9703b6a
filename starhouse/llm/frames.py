"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from starhouse.operators.joins import broadcast_if_small
from starhouse.operators.ordering import top_k_per_group
from starhouse.session import materialize, get_shuffle_partitions

ROWS_PER_SALT = 200
SALTED_KEYS = 10_000


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last."""
    doc_id = col(id_col)
    fields = {"unnamed": doc_id.isNull(), "id": doc_id, "text_hash": xxhash64(text_col)}
    # Make the fields nullable to match keys returned by Python UDFs. Otherwise Spark would cast
    # one side of a join and shuffle that side again.
    return struct(*(when(v.isNotNull(), v).alias(name) for name, v in fields.items()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df.key``."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    other_cols = [
        docs[index] for index, name in enumerate(docs.columns) if name != text_col
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(to_json(struct(*other_cols)))
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            keys_df.select(col("key").alias(key_col)).hint("merge"),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows, salting hot keys to avoid skew.

    ``groups`` has one row per non-null ``key``, with the group's row count in ``size``. The
    ``SALTED_KEYS`` largest groups are salted. Only their keys are broadcast, and no other key can
    account for more than ``1 / SALTED_KEYS`` of the rows.
    """
    groups = materialize(groups)
    max_salts = lit(4 * get_shuffle_partitions(rows.sparkSession))
    hot_keys = broadcast(
        groups.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), key)
        .limit(SALTED_KEYS)
        .select(
            key, least(ceil(col("size") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left = rows.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_salts")
    right = (
        groups.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return left.join(right.hint("merge"), [key, "_salt"], how).drop("_salt")


def bounded_sample(
    df: DataFrame, value_col: str, size: int, stratum: Column
) -> DataFrame:
    """Sample up to ``size`` distinct values per ``stratum``, randomly ranked in ``place``.

    Sampling uses a hash of the value, so the result is independent of partitioning. Strata are
    counted first so that the scan can filter each down to a small multiple of ``size`` values.
    """
    rows = df.select(stratum.alias("stratum"), value_col).filter(
        col("stratum").isNotNull()
    )
    counts = rows.groupBy("stratum").agg(
        approx_count_distinct(value_col).alias("_values")
    )
    hash_fraction = pmod(xxhash64(value_col), lit(2**52)) / 2**52
    is_sampled = hash_fraction * col("_values") < 2 * size + 50
    sampled = (
        rows.join(broadcast_if_small(counts), "stratum")
        .filter(is_sampled)
        .drop("_values")
    )
    return top_k_per_group(
        sampled.distinct(), ["stratum"], [hash_fraction, value_col], size
    )
