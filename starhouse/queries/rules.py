"""Jobs that evaluate each cleaning and arithmetic rule against the raw data.

Every job lists the rule's distinct inputs with their ``row_count`` and its ``result``, so that a
data steward can review a rule against the real records before a load relies on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starhouse.functions import numbers, text
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import read_landed

_RATIO_COLUMNS = ("enrollment_total", "teachers_total")
_FEMALE_PCT_COLUMNS = ("enrollment_female", "enrollment_total")
_RATIO_EXPR = f"enrollment_total / {sql.or_one('teachers_total')}"
_FEMALE_PCT_EXPR = f"enrollment_female / {sql.or_one('enrollment_total')} * 100"


def _evaluate_rule(
    df: DataFrame, input_columns: tuple[str, ...], rule: Callable[..., Column]
) -> DataFrame:
    counts_df = df.groupBy(*input_columns).agg(count("*").alias("row_count"))
    return counts_df.withColumn("result", rule(*map(col, input_columns)))


def _build_rule_sql(
    table: str, input_columns: tuple[str, ...], result_expr: str
) -> str:
    columns = ", ".join(input_columns)
    return f"""
SELECT {columns}, count(*) AS row_count, {result_expr} AS result FROM {table} GROUP BY {columns}"""


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from school names."""
    return _evaluate_rule(
        read_landed(spark, data_dir), ("school_name",), text.strip_text
    )


STRIP_TEXT_SQL = _build_rule_sql(
    "education_raw", ("school_name",), sql.stripped("school_name")
)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert LGA names to title case."""
    return _evaluate_rule(read_landed(spark, data_dir), ("lga",), text.title_case)


TITLE_CASE_SQL = _build_rule_sql("education_raw", ("lga",), sql.titled("lga"))


def zero_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero teacher counts with one, giving the denominator used by staged indicators."""
    return _evaluate_rule(
        read_landed(spark, data_dir), ("teachers_total",), numbers.one_if_zero
    )


ZERO_TO_ONE_SQL = _build_rule_sql(
    "education_raw", ("teachers_total",), sql.or_one("teachers_total")
)


def null_if_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace zero teacher counts with null, giving the denominator used by the ratio report."""
    return _evaluate_rule(
        read_landed(spark, data_dir), ("teachers_total",), numbers.null_if_zero
    )


NULL_IF_ZERO_SQL = _build_rule_sql(
    "education_raw", ("teachers_total",), "nullif(teachers_total, 0)"
)


def ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded student-teacher ratio."""
    return _evaluate_rule(read_landed(spark, data_dir), _RATIO_COLUMNS, numbers.ratio)


RATIO_SQL = _build_rule_sql("education_raw", _RATIO_COLUMNS, _RATIO_EXPR)


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded female enrollment percentage."""
    return _evaluate_rule(
        read_landed(spark, data_dir), _FEMALE_PCT_COLUMNS, numbers.percentage
    )


PERCENTAGE_SQL = _build_rule_sql("education_raw", _FEMALE_PCT_COLUMNS, _FEMALE_PCT_EXPR)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the student-teacher ratio half-even to two decimal places, as in staging."""

    def round_ratio(enrollment: Column, teachers: Column) -> Column:
        return numbers.round_half_even(numbers.ratio(enrollment, teachers), 2)

    return _evaluate_rule(read_landed(spark, data_dir), _RATIO_COLUMNS, round_ratio)


ROUND_HALF_EVEN_SQL = _build_rule_sql(
    "education_raw", _RATIO_COLUMNS, sql.round_two_places(_RATIO_EXPR)
)


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the student-teacher ratio half-up to one decimal place, as in the ratio report."""

    def round_ratio(enrollment: Column, teachers: Column) -> Column:
        return numbers.round_half_up(enrollment / numbers.null_if_zero(teachers), 1)

    return _evaluate_rule(read_landed(spark, data_dir), _RATIO_COLUMNS, round_ratio)


ROUND_HALF_UP_SQL = _build_rule_sql(
    "education_raw",
    _RATIO_COLUMNS,
    "round((enrollment_total / nullif(teachers_total, 0))::DECIMAL(38, 10), 1)::DOUBLE",
)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the female enrollment percentage for display on the dashboard."""

    def format_female_pct(
        female_enrollment: Column, total_enrollment: Column
    ) -> Column:
        return numbers.format_percent(
            numbers.percentage(female_enrollment, total_enrollment)
        )

    return _evaluate_rule(
        read_landed(spark, data_dir), _FEMALE_PCT_COLUMNS, format_female_pct
    )


FORMAT_PERCENT_SQL = _build_rule_sql(
    "education_raw", _FEMALE_PCT_COLUMNS, f"printf('%.1f%%', {_FEMALE_PCT_EXPR})"
)


def coalesce_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total health staff as doctors plus nurses, treating null counts as zero."""
    return _evaluate_rule(
        read_landed(spark, data_dir, "health"),
        ("doctors", "nurses"),
        numbers.coalesce_add,
    )


COALESCE_ADD_SQL = _build_rule_sql(
    "health_raw", ("doctors", "nurses"), "coalesce(doctors, 0) + coalesce(nurses, 0)"
)


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast revenue to double, since a 32-bit float would lose whole-unit precision."""
    revenue_df = read_landed(spark, data_dir, "revenue")
    return _evaluate_rule(
        revenue_df, ("total_revenue",), lambda amount: amount.cast("double")
    )


CAST_DOUBLE_SQL = _build_rule_sql(
    "revenue_raw", ("total_revenue",), "total_revenue::DOUBLE"
)


def to_billions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert revenue to billions without rounding."""
    return _evaluate_rule(
        read_landed(spark, data_dir, "revenue"), ("total_revenue",), numbers.to_billions
    )


TO_BILLIONS_SQL = _build_rule_sql(
    "revenue_raw", ("total_revenue",), "total_revenue / 1e9"
)
