"""Data-quality checks. Parquet enforces no constraints, so each check queries for violations."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    inline,
    length,
    lit,
    shiftright,
    struct,
    when,
)

from starhouse.operators.joins import union_by_name
from starhouse.schemas import TOTAL_COMPONENTS, StarTable

StarRows = Mapping[StarTable, DataFrame]


class ConstraintViolation(ValueError):
    """Raised when rows violate table constraints; ``counts`` holds the violations per rule."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        super().__init__(
            "; ".join(f"{rule}: {count} found" for rule, count in counts.items())
        )
        self.counts = dict(counts)


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return _row_counts(df.dropna(subset=list(columns)), *columns).filter(
        col("row_count") > 1
    )


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, identified by ``column_name``."""
    return _find_violations(
        df, [(col(name).isNull(), {"column_name": lit(name)}) for name in columns]
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, dimension: DataFrame, primary_key: str
) -> DataFrame:
    """Return non-null foreign keys missing from the dimension, with their ``row_count``."""
    key_counts = _row_counts(df.dropna(subset=foreign_key), foreign_key)
    return key_counts.join(
        dimension.select(col(primary_key).alias(foreign_key)), foreign_key, "left_anti"
    )


def find_overlong_values(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return distinct strings that exceed their column's length limit, with their ``row_count``."""
    rules = [
        (
            length(name) > max_length,
            {
                "column_name": lit(name),
                "bad_value": col(name),
                "value_length": length(name).cast("long"),
                "max_length": lit(max_length).cast("long"),
            },
        )
        for name, max_length in max_lengths.items()
    ]
    violations = _find_violations(df, rules)
    return _row_counts(
        violations, "column_name", "bad_value", "value_length", "max_length"
    )


def find_mismatched_totals(df: DataFrame) -> DataFrame:
    """Return each row once per ``TOTAL_COMPONENTS`` total that differs from its components' sum."""
    available_columns = set(df.columns)
    rules = []
    for total, (first, second) in TOTAL_COMPONENTS.items():
        if total in available_columns:
            reported = col(total)
            parts_sum = col(first) + col(second)
            details = {
                "total_column": lit(total),
                "reported": reported,
                "parts_sum": parts_sum,
                "difference": reported - parts_sum,
            }
            rules.append((reported != parts_sum, details))
    return _find_violations(df, rules)


def find_constraint_violations(
    tables: StarRows, validated_tables: StarRows | None = None
) -> DataFrame:
    """Return each violated ``rule`` and the ``row_count`` that a database would reject.

    A fact table's dimensions must be in either ``tables`` or ``validated_tables``.
    """
    all_violations = union_by_name(
        violations.select(lit(f"{table.name} {rule}").alias("rule"), "row_count")
        for table in tables
        for rule, violations in _declared_checks(
            table, {**(validated_tables or {}), **tables}
        )
    )
    return all_violations.groupBy("rule").agg(F.sum("row_count").alias("row_count"))


def enforce_constraints(
    tables: StarRows, validated_tables: StarRows | None = None
) -> None:
    """Raise ``ConstraintViolation`` if any table violates its constraints."""
    violations = find_constraint_violations(tables, validated_tables).collect()
    if violations:
        raise ConstraintViolation(dict(sorted(violations)))


def _declared_checks(
    table: StarTable, tables: StarRows
) -> Iterator[tuple[str, DataFrame]]:
    df = tables[table]
    for columns in filter(None, [table.primary_key, table.unique]):
        yield f"unique ({', '.join(columns)})", _duplicate_key_counts(df, columns)
    if required := table.primary_key + table.required:
        missing = find_missing_values(df, required).withColumn("row_count", lit(1))
        yield f"not null ({', '.join(required)})", missing
    if table.widths:
        yield f"length ({', '.join(table.widths)})", find_overlong_values(
            df, table.widths
        )
    for dimension in table.dimensions:
        key = dimension.key
        yield f"foreign key ({key})", find_orphan_keys(df, key, tables[dimension], key)


def _duplicate_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows beyond the first for each key, as partial ``row_count`` values to be summed.

    Integer ids are mostly consecutive, so they are aggregated into 64-bit bitmaps. This keeps
    the shuffle small even for the largest fact table.
    """
    if [dtype for _, dtype in df.select(*columns).dtypes] != ["bigint"]:
        return find_duplicate_keys(df, columns).withColumn(
            "row_count", col("row_count") - 1
        )
    key = col(columns[0])
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    return (
        df.filter(key.isNotNull())
        .groupBy(shiftright(key, 6))
        .agg((F.count("*") - bit_count(bit_or(bit))).alias("row_count"))
        .filter(col("row_count") > 0)
    )


def _row_counts(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def _find_violations(
    df: DataFrame, rules: Sequence[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Evaluate all rules in one pass, returning each row once per violated rule with its details."""
    results = (
        when(
            is_violated, struct(*(value.alias(name) for name, value in details.items()))
        )
        for is_violated, details in rules
    )
    any_violated = functools.reduce(
        operator.or_, (is_violated for is_violated, _ in rules)
    )
    return df.filter(any_violated).select("*", inline(array_compact(array(*results))))
