"""Staging: drop exact duplicates, clean text columns and derive each domain's indicators.

Deduplication runs first, on the raw values. Rows that differ only in whitespace, case or source
file are therefore retained, and the quality checks report them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starhouse.functions.numbers import coalesce_add, percentage, ratio, round_half_even
from starhouse.functions.periods import MONTH_NAMES, month_number, year_month
from starhouse.functions.text import percent_decode, normalise_name, strip_text
from starhouse.operators.joins import null_safe_join
from starhouse.operators.ordering import ascending
from starhouse.schemas import DOMAIN_ITEM_COLUMNS

# Cleaning function for each text column, shared by all domains.
TEXT_RULES = {
    "lga": normalise_name,
    "month": partial(normalise_name, usual=MONTH_NAMES),
    "school_name": strip_text,
    "school_type": strip_text,
    "facility_name": strip_text,
    "facility_type": strip_text,
    "ownership": strip_text,
}

PREVIEW_COLUMNS = (
    "lga",
    "school_name",
    "enrollment_total",
    "student_teacher_ratio",
    "female_enrollment_pct",
)


def with_source_file(df: DataFrame, label: str | None = None) -> DataFrame:
    """Add ``source_file``, set to ``label`` if given or to each row's input file name."""
    file_name = percent_decode("_metadata.file_name")
    return df.withColumn("source_file", file_name if label is None else lit(label))


def clean_text(df: DataFrame) -> DataFrame:
    """Apply ``TEXT_RULES`` to the matching columns of ``df``."""
    text_columns = [name for name in df.columns if name in TEXT_RULES]
    return df.withColumns({name: TEXT_RULES[name](name) for name in text_columns})


def with_indicators(returns: DataFrame) -> DataFrame:
    """Add the student-teacher ratio and female pupil and teacher percentages, to two decimals."""
    pupils = col("enrollment_total")
    teachers = col("teachers_total")
    indicators = {
        "student_teacher_ratio": ratio(pupils, teachers),
        "female_enrollment_pct": percentage(col("enrollment_female"), pupils),
        "female_teacher_pct": percentage(col("teachers_female"), teachers),
    }
    return returns.withColumns(
        {name: round_half_even(v, 2) for name, v in indicators.items()}
    )


def with_period(revenue: DataFrame) -> DataFrame:
    """Add ``year_month``, which is null unless the cleaned row has a valid month."""
    return revenue.withColumn(
        "year_month", year_month(col("year"), month_number(col("month")))
    )


def range_partition(landed: DataFrame) -> DataFrame:
    """Range-partition landed rows on all columns so that staging needs no further shuffle.

    Duplicates are rare, so map-side deduplication would buffer a task's whole input for little
    gain. Range partitioning also keeps each LGA's rows together, which compresses far better.
    """
    return landed.repartitionByRange(*landed.columns)


def clean_and_deduplicate(landed: DataFrame) -> DataFrame:
    """Deduplicate the landed rows of any domain, then clean their text columns."""
    return clean_text(landed.distinct())


def stage_education(landed: DataFrame) -> DataFrame:
    """Deduplicate and clean school returns, and add their three indicators."""
    return with_indicators(clean_and_deduplicate(landed))


def stage_health(landed: DataFrame) -> DataFrame:
    """Deduplicate and clean facility returns, and add ``health_staff`` (doctors plus nurses)."""
    return clean_and_deduplicate(landed).withColumn(
        "health_staff", coalesce_add("doctors", "nurses")
    )


def stage_revenue(landed: DataFrame) -> DataFrame:
    """Deduplicate and clean revenue rows, and add ``year_month``. Totals are not recomputed."""
    return with_period(clean_and_deduplicate(landed))


STAGING_STEPS = {
    "education": stage_education,
    "health": stage_health,
    "revenue": stage_revenue,
}


def stage_domains(landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply each domain's staging step to its landed rows."""
    return {domain: STAGING_STEPS[domain](df) for domain, df in landed.items()}


def sort_for_storage(staged: DataFrame, domain: str) -> DataFrame:
    """Sort partitions by LGA, item and year to cluster names in files and later shuffles."""
    return staged.sortWithinPartitions("lga", DOMAIN_ITEM_COLUMNS[domain], "year")


def preview(
    staged: DataFrame, columns: tuple[str, ...] = PREVIEW_COLUMNS, n: int = 5
) -> DataFrame:
    """Return ``n`` rows for a spot check, sorted so that the result is deterministic."""
    return staged.select(*columns).orderBy(ascending(*columns)).limit(n)


def preview_education(landed: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``preview`` of ``stage_education`` without shuffling the whole landing table.

    The first ``n`` rows can only come from the first ``n`` LGAs, so only those are staged.
    """
    normalised = landed.withColumn("_area", normalise_name("lga"))
    first_lgas = (
        normalised.select("_area").distinct().orderBy(ascending("_area")).limit(n)
    )
    candidates = null_safe_join(
        normalised, broadcast(first_lgas), ["_area"], "left_semi"
    ).drop("_area")
    return preview(stage_education(candidates), n=n)
