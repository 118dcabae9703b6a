"""Audits that profile landed data and show where a load would drop or fan out rows.

Fan-out is calculated from row counts, so an audit stays cheap even when the load would not be.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starhouse.functions.numbers import zero_if_null
from starhouse.functions.text import quote_identifier, strip_text
from starhouse.operators.dimensions import lga_members, year_members
from starhouse.operators.facts import row_multiplicity
from starhouse.operators.joins import null_safe_join, union_by_name
from starhouse.operators.returns import has_return_key
from starhouse.operators.staging import TEXT_RULES, clean_text
from starhouse.schemas import (
    COUNT_COLUMNS,
    HEADCOUNT_COMPONENTS,
    LGA_WIDTH,
    SCHOOL_TEXT_COLUMNS,
)
from starhouse.session import materialize
from starhouse.sources.literals import create_literal_df


def count_rows_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stage`` and ``row_count`` per DataFrame, summing ``copies`` where present."""
    return union_by_name(
        df.agg(
            lit(stage).alias("stage"),
            zero_if_null(F.sum(row_multiplicity(df))).alias("row_count"),
        )
        for stage, df in stages.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, distinct values, range, length and padding per string or integer column.

    Value counts for all columns take one pass, so a frequent value is shuffled once per task.
    """
    column_types = [(name, dtype == "string") for name, dtype in df.dtypes]
    cells = (
        struct(
            lit(name).alias("column_name"),
            (col(name) if is_text else lit(None)).cast("string").alias("text"),
            (lit(None) if is_text else col(name)).cast("long").alias("number"),
        )
        for name, is_text in column_types
    )
    value_counts = (
        df.select(inline(array(*cells)))
        .groupBy("column_name", "text", "number")
        .count()
    )

    text, frequency = col("text"), col("count")
    is_null = text.isNull() & col("number").isNull()
    stats = value_counts.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max(length(text)).cast("long").alias("max_length"),
        F.sum(when(strip_text(text) != text, frequency)).alias("padded_count"),
    )
    columns_df = create_literal_df(
        df.sparkSession, column_types, "column_name string, is_text boolean"
    )
    return columns_df.join(stats, "column_name", "left").select(
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "min_value",
        "max_value",
        "max_length",
        when(col("is_text"), zero_if_null("padded_count")).alias("padded_count"),
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Profile the data type, value counts and range of each string or numeric column."""
    columns_df = create_literal_df(
        df.sparkSession, df.dtypes, "column_name string, stored_type string"
    )

    def build_cell(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = (
            col(quote_identifier(name))
            if dtype == "string"
            else col(quote_identifier(name)) + 0
        )
        number = lit(None) if dtype == "string" else value
        return struct(lit(name), value.cast("string"), number.cast("double"))

    cells = array(*(build_cell(*column) for column in df.dtypes))
    cells_schema = "array<struct<column_name: string, text: string, number: double>>"
    value_counts = (
        df.select(inline(cells.cast(cells_schema)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    is_not_null = col("text").isNotNull()
    frequency = col("count")
    count_aggs = {
        "value_count": F.sum(when(is_not_null, frequency)),
        "null_count": F.sum(when(~is_not_null, frequency)),
        "distinct_count": count("text"),
    }
    stats = value_counts.groupBy("column_name").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    return columns_df.join(stats, "column_name", "left").fillna(0, list(count_aggs))


def validate_source_files(staged: DataFrame) -> DataFrame:
    """Count null and overlong LGAs per source file, and mark files with neither as ``accepted``."""
    return (
        staged.groupBy("source_file")
        .agg(
            count("*").alias("staged_rows"),
            count_if(col("lga").isNull()).alias("null_lga"),
            count_if(length("lga") > LGA_WIDTH).alias("long_lga"),
        )
        .withColumn("accepted", col("null_lga") + col("long_lga") == 0)
    )


def compute_delivery_quality(landed: DataFrame) -> DataFrame:
    """Count each file's distinct returns that fail each check, and the percentage that pass all.

    A return is counted under every check it fails. ``repeated_rows`` counts the extra duplicates.
    """

    def any_of(conditions: Iterable[Column]) -> Column:
        return functools.reduce(operator.or_, conditions).eqNullSafe(True)

    issue_flags = {
        "unkeyed": ~has_return_key(),
        "untidy_text": any_of(
            TEXT_RULES[name](name) != col(name) for name in SCHOOL_TEXT_COLUMNS
        ),
        "missing_counts": any_of(col(name).isNull() for name in COUNT_COLUMNS),
        "negative_counts": any_of(col(name) < 0 for name in COUNT_COLUMNS),
        "unbalanced_totals": any_of(
            col(total) != col(first) + col(second)
            for total, (first, second) in HEADCOUNT_COMPONENTS.items()
        ),
    }
    return_count = count("*")
    valid_count = count_if(~any_of(map(col, issue_flags)))
    return (
        landed.groupBy(*landed.columns)
        .count()
        .withColumns(issue_flags)
        .groupBy("source_file")
        .agg(
            return_count.alias("returns"),
            (F.sum("count") - return_count).alias("repeated_rows"),
            *(count_if(name).alias(name) for name in issue_flags),
            (100.0 * valid_count / return_count).alias("sound_pct"),
        )
    )


def find_duplicate_files(landed: DataFrame) -> DataFrame:
    """Find files with the same set of rows as an ``original_file``, whose name sorts first.

    A file's fingerprint is the XOR of 256-bit digests of its distinct rows. XOR is order-independent
    and supports partial aggregation, so no task has to process a whole file or pair of files.
    """
    row_json = to_json(
        struct(*(name for name in landed.columns if name != "source_file"))
    )
    digests = landed.select(
        "source_file", unhex(sha2(row_json, 256)).alias("digest")
    ).distinct()
    hashes = (xxhash64(lit(seed), "digest") for seed in range(4))
    fingerprints = materialize(
        digests.groupBy("source_file").agg(
            count("*").alias("distinct_rows"),
            array(*map(bit_xor, hashes)).alias("fingerprint"),
        )
    )
    join_keys = ["fingerprint", "distinct_rows"]
    originals = fingerprints.groupBy(*join_keys).agg(
        F.min("source_file").alias("original_file")
    )
    return (
        null_safe_join(fingerprints, originals, join_keys)
        .filter(col("source_file") != col("original_file"))
        .select("source_file", "original_file", "distinct_rows")
    )


def find_duplicate_school_names(returns: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Find duplicate names in ``dim_school`` and the fan-out they cause when joined to ``returns``."""
    has_null_lga = F.max(col("lga_name").isNull()).cast("long")
    duplicate_names = (
        dim_school.groupBy("school_name")
        .agg(
            count("*").alias("school_count"),
            (count_distinct("lga_name") + has_null_lga).alias("lga_count"),
        )
        .filter(col("school_count") > 1)
    )
    return_totals = returns.groupBy("school_name").agg(
        count("*").alias("rows"), F.sum("enrollment_total").alias("students")
    )
    return null_safe_join(
        duplicate_names, return_totals, ["school_name"], "left"
    ).select(
        *duplicate_names.columns,
        zero_if_null("rows").alias("staged_rows"),
        (zero_if_null("rows") * col("school_count")).alias("fact_rows"),
        (zero_if_null("students") * (col("school_count") - 1)).alias("excess_students"),
    )


def measure_domain_fanout(domains: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and students per LGA before and after joining the domains on ``lga`` alone."""
    tagged = union_by_name(
        df.withColumn("domain", lit(name)) for name, df in domains.items()
    )
    lga_counts = (
        tagged.dropna(subset="lga")
        .groupBy("lga")
        .agg(
            *(
                count_if(col("domain") == name).alias(f"{name}_rows")
                for name in domains
            ),
            zero_if_null(F.sum("enrollment_total")).alias("students"),
        )
    )
    fanout = col("health_rows") * col("revenue_rows")
    joined_rows = col("education_rows") * fanout
    return lga_counts.select(
        "lga",
        "education_rows",
        "health_rows",
        "revenue_rows",
        joined_rows.alias("joined_rows"),
        (joined_rows == 0).alias("is_lost"),
        "students",
        (col("students") * fanout).alias("joined_students"),
    )


def count_education_build_rows(
    landed: DataFrame, incoming: DataFrame, year: int
) -> DataFrame:
    """Count the rows at each stage of a build for ``year`` that appends ``incoming`` to ``landed``."""
    raw = union_by_name([landed, incoming.withColumn("is_new", lit(True))])
    distinct_rows = raw.groupBy(*landed.columns).agg(
        count("is_new").alias("landed"), count("*").alias("raw")
    )
    schools = materialize(
        clean_text(distinct_rows)
        .groupBy(*SCHOOL_TEXT_COLUMNS)
        .agg(
            F.sum("landed").alias("landed"),
            F.sum("raw").alias("raw"),
            count("*").alias("clean"),
            count_if(col("year") == year).alias("in_year"),
        )
    )
    fact = schools.groupBy("school_name").agg(
        (count("*") * F.sum("in_year")).alias("copies")
    )
    sums = [
        zero_if_null(F.sum(name)).alias(name) for name in ("landed", "raw", "clean")
    ]
    totals = schools.agg(*sums, count("*").alias("dim_school"))
    star_tables = {
        "dim_lga": lga_members([schools]),
        "dim_date": year_members(raw, [year]),
        "fact": fact,
    }
    return totals.unpivot([], totals.columns, "stage", "row_count").unionByName(
        count_rows_by_stage(star_tables)
    )
