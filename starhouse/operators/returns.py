"""Deduplicate school returns by school and year, apply corrections and track change history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starhouse.functions.numbers import zero_if_null
from starhouse.functions.text import has_text
from starhouse.operators.joins import semi_join, union_by_name
from starhouse.operators.ordering import (
    RunningAggregate,
    max_row_per_key,
    with_running_aggregates,
)
from starhouse.operators.staging import clean_text, with_indicators
from starhouse.schemas import (
    HEADCOUNT_COMPONENTS,
    RETURN_FIELDS,
    RETURN_KEY,
    SCHOOL_KEY,
)

SUBMISSION_ORDER = ("submitted_at", "submission_id")


def has_return_key() -> Column:
    """Check whether a raw or cleaned row has a complete school and year key."""
    return col("year").isNotNull() & has_text("lga") & has_text("school_name")


def current_returns(
    landed: DataFrame, only: DataFrame | None = None, by_school: bool = False
) -> DataFrame:
    """Select the cleaned return from the latest delivery for each school and year.

    File names sort by delivery date, and the field values break ties. Duplicates cannot affect
    the result, so this takes one shuffle and needs no prior staging. If ``only`` is given, rows
    are filtered to its schools and years before the shuffle.

    Use ``by_school`` when the result will be written. It orders rows by LGA and school for the
    best compression, and deduplicates only after the shuffle, which saves a sort.
    """
    cleaned = clean_text(landed.filter(has_return_key()))
    if only is not None:
        cleaned = semi_join(cleaned, only, RETURN_KEY)
    if by_school:
        cleaned = cleaned.repartitionByRange(*SCHOOL_KEY)
    precedence = ("source_file", *RETURN_FIELDS)
    return with_indicators(max_row_per_key(cleaned, RETURN_KEY, precedence, by_school))


def fill_missing_counts(returns: DataFrame) -> DataFrame:
    """Derive a missing total, male or female count from the other two and recompute indicators.

    Values are never estimated, and negative counts are neither used nor derived.
    ``filled_counts`` holds the number of counts filled in each row.
    """

    def null_if_negative(count: Column) -> Column:
        return when(count >= 0, count)

    derived_counts = {}
    for total, (male, female) in HEADCOUNT_COMPONENTS.items():
        total_count, male_count, female_count = (
            null_if_negative(col(name)) for name in (total, male, female)
        )
        derived_counts[total] = male_count + female_count
        derived_counts[male] = null_if_negative(total_count - female_count)
        derived_counts[female] = null_if_negative(total_count - male_count)

    filled_flags = (
        col(name).isNull() & count.isNotNull() for name, count in derived_counts.items()
    )
    filled_columns = {
        name: coalesce(name, count) for name, count in derived_counts.items()
    }
    filled_columns["filled_counts"] = sum(
        is_filled.cast("long") for is_filled in filled_flags
    )
    return with_indicators(returns.withColumns(filled_columns))


def valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that have a complete key, cleaned and with indicators."""
    return with_indicators(clean_text(corrections.filter(has_return_key())))


def unkeyed_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that have an incomplete key, unmodified."""
    return corrections.filter(~has_return_key())


def as_uncorrected(current: DataFrame) -> DataFrame:
    """Convert current returns to the corrected table's schema, with outcome ``kept``."""
    return current.withColumns(
        {
            "submission_id": lit(None).cast("long"),
            "submitted_at": lit(None).cast("timestamp"),
            "outcome": lit("kept"),
        }
    )


def as_inserted(corrections: DataFrame) -> DataFrame:
    """Convert valid corrections to the corrected table's schema, with outcome ``inserted``."""
    return corrections.withColumns(
        {"source_file": lit(None).cast("string"), "outcome": lit("inserted")}
    )


def resolve_latest_versions(versions: DataFrame) -> DataFrame:
    """Reduce stored rows and corrections to the latest version of each school and year.

    The outcome is relative to the table before any correction, so the merge is idempotent.
    """
    fields = [
        c
        for c in versions.columns
        if c not in (*RETURN_KEY, *SUBMISSION_ORDER, "outcome")
    ]
    latest = versions.groupBy(*RETURN_KEY).agg(
        F.max(struct(*SUBMISSION_ORDER, *fields)).alias("winner"),
        bool_or(col("outcome") != "inserted").alias("was_landed"),
    )
    outcome = (
        when(col("winner.submission_id").isNull(), "kept")
        .when(col("was_landed"), "updated")
        .otherwise("inserted")
    )
    return latest.select(*RETURN_KEY, "winner.*", outcome.alias("outcome"))


def change_log(landed: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row for each field that a correction changed from the previous version."""
    columns = (*RETURN_KEY, *RETURN_FIELDS)
    submissions = (
        valid_corrections(corrections).select(*columns, *SUBMISSION_ORDER).distinct()
    )
    originals = current_returns(landed, only=submissions).select(*columns)
    # Originals have no submission time, so they sort first. The max over preceding rows is the
    # previous version and, unlike lag, doesn't require a key's whole history in a single task.
    version = struct(*SUBMISSION_ORDER, *RETURN_FIELDS)
    with_previous = with_running_aggregates(
        union_by_name([submissions, originals]),
        RETURN_KEY,
        SUBMISSION_ORDER,
        previous=RunningAggregate(F.max, version, "before"),
    )
    comparisons = (
        struct(
            lit(name).alias("field_name"),
            col("previous")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in RETURN_FIELDS
    )
    return (
        with_previous.filter(col("submission_id").isNotNull())
        .select("submission_id", *RETURN_KEY, inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("submission_id", "field_name", *RETURN_KEY, "old_value", "new_value")
    )


def correction_impact(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Sum pupils and teachers before and after corrections for each corrected LGA and year.

    Shows which published totals must be restated. Sums ignore nulls and default to 0.
    """
    measures = {"pupils": "enrollment_total", "teachers": "teachers_total"}
    version = struct(*measures.values())
    originals = current.select(*RETURN_KEY, version.alias("before"))
    submissions = valid_corrections(corrections).select(
        *RETURN_KEY, *SUBMISSION_ORDER, version.alias("after")
    )
    latest = max_row_per_key(submissions, RETURN_KEY, SUBMISSION_ORDER)

    versions = {"before": col("before"), "after": coalesce("after", "before")}
    sums = (
        zero_if_null(F.sum(values[column])).alias(f"{name}_{suffix}")
        for name, column in measures.items()
        for suffix, values in versions.items()
    )
    has_original = col("before").isNotNull()
    is_corrected = col("after").isNotNull()
    return (
        originals.join(latest, list(RETURN_KEY), "full")
        .groupBy("lga", "year")
        .agg(
            count_if(has_original & is_corrected).alias("updated_returns"),
            count_if(~has_original).alias("inserted_returns"),
            *sums,
        )
        .filter(col("updated_returns") + col("inserted_returns") > 0)
    )


def school_history(current: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each school's type and ownership.

    A school has one current return per year, which keeps the window partitions small.
    """
    school_window = Window.partitionBy(*SCHOOL_KEY).orderBy("year")
    unbounded_window = school_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = struct("school_type", "ownership")
    version_starts = current.withColumns(
        {
            "is_start": ~attributes.eqNullSafe(lag(attributes).over(school_window)),
            "position": row_number().over(school_window),
            "past_last": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("is_start")
    valid_to = lead("year").over(school_window)
    next_position = coalesce(lead("position").over(school_window), "past_last")
    return version_starts.select(
        *SCHOOL_KEY,
        row_number().over(school_window).cast("long").alias("version_no"),
        "school_type",
        "ownership",
        col("year").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_position - col("position")).alias("return_count"),
    )
