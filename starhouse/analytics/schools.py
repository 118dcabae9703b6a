"""School comparisons within a year. Inputs are current returns, one row per school and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, explode, lit, when

from starhouse.functions.numbers import safe_divide
from starhouse.operators.joins import null_safe_join
from starhouse.operators.ordering import (
    medians,
    top_k_per_group,
    value_positions,
    with_positions,
)
from starhouse.schemas import RETURN_KEY
from starhouse.session import materialize

RATIO_COLUMN = "student_teacher_ratio"


def find_worst_staffed_schools(current: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` schools with the highest student-teacher ratio per LGA and year."""
    detail_cols = ("school_name", "enrollment_total", "teachers_total", RATIO_COLUMN)
    order_by = (desc(RATIO_COLUMN), desc("enrollment_total"), "school_name")
    top_k = top_k_per_group(
        current.dropna(subset=RATIO_COLUMN), ["lga", "year"], order_by, k
    )
    return top_k.select("lga", "year", "place", *detail_cols)


def rank_by_ratio(current: DataFrame) -> DataFrame:
    """Compute exact yearly overall and LGA ranks (highest ratio first) and overall percentiles."""
    schools = materialize(
        current.select(*RETURN_KEY, RATIO_COLUMN).dropna(subset=RATIO_COLUMN)
    )
    # Emit each school twice: under its own LGA, and under a null LGA for the overall ranking.
    exploded = schools.withColumn("lga", explode(array("lga", lit(None))))
    positions = materialize(value_positions(exploded, ["year", "lga"], RATIO_COLUMN))

    rank = col("above") + 1
    cumulative_count = col("below") + col("at")
    lga_ranks = positions.select("year", "lga", RATIO_COLUMN, rank.alias("lga_rank"))
    overall_ranks = positions.filter(col("lga").isNull()).select(
        "year",
        RATIO_COLUMN,
        rank.alias("overall_rank"),
        (100.0 * cumulative_count / (cumulative_count + col("above"))).alias(
            "percentile"
        ),
    )
    ranked = null_safe_join(
        null_safe_join(schools, overall_ranks, ["year", RATIO_COLUMN]),
        lga_ranks,
        ["year", "lga", RATIO_COLUMN],
    )
    return ranked.select(
        *RETURN_KEY, RATIO_COLUMN, "overall_rank", "lga_rank", "percentile"
    )


def with_overall_rank(current: DataFrame) -> DataFrame:
    """Add ``overall_rank`` as defined by ``rank_by_ratio``. It is null where the ratio is null."""
    ranked = with_positions(current, ["year"], RATIO_COLUMN)
    return ranked.select(*current.columns, (col("above") + 1).alias("overall_rank"))


def find_enrollment_outliers(
    current: DataFrame, min_peers: int = 8, mad_threshold: float = 5
) -> DataFrame:
    """Find enrollments more than ``mad_threshold`` median absolute deviations from the peer median.

    Peer groups are defined by LGA, year and school type. Medians are exact.
    """
    peer_cols = ["lga", "year", "school_type"]
    value_col = "enrollment_total"
    returns = materialize(
        current.select(*RETURN_KEY, "school_type", value_col).dropna(subset=value_col)
    )
    peer_medians = medians(returns, peer_cols, value_col).filter(
        col("size") >= min_peers
    )
    deviations = materialize(
        null_safe_join(returns, peer_medians, peer_cols).select(
            *returns.columns,
            col("size").alias("peer_count"),
            col("median").alias("peer_median"),
            F.abs(col(value_col) - col("median")).alias("gap"),
        )
    )
    peer_mads = medians(deviations, peer_cols, "gap").filter(col("median") > 0)
    return (
        null_safe_join(
            deviations,
            peer_mads.withColumnRenamed("median", "peer_deviation"),
            peer_cols,
        )
        .filter(col("gap") > mad_threshold * col("peer_deviation"))
        .drop("gap", "size")
    )


def compute_gender_parity(current: DataFrame) -> DataFrame:
    """Compute gender parity, single-sex schools and female teacher share per LGA, year and type."""
    girls = col("enrollment_female")
    boys = col("enrollment_male")
    women = col("teachers_female")
    men = col("teachers_male")
    has_staff_counts = (women >= 0) & (men >= 0)
    total_women, total_teachers = (
        F.sum(when(has_staff_counts, n)) for n in (women, women + men)
    )
    return (
        current.filter((girls >= 0) & (boys >= 0))
        .groupBy("lga", "year", "school_type")
        .agg(
            F.sum(girls).alias("girls"),
            F.sum(boys).alias("boys"),
            safe_divide(F.sum(girls), F.sum(boys)).alias("parity_index"),
            count_if((girls > 0) & (boys == 0)).alias("girls_only"),
            count_if((boys > 0) & (girls == 0)).alias("boys_only"),
            safe_divide(100.0 * total_women, total_teachers).alias("women_teacher_pct"),
        )
    )
