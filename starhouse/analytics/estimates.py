"""Approximate analytics using sketches and sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from starhouse.functions.numbers import ceil_divide
from starhouse.operators.ordering import RunningAggregate, with_running_aggregates
from starhouse.schemas import RETURN_KEY, SCHOOL_KEY

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%; small sets are compact and exact.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_school_sketches(cleaned: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct schools per LGA and year. Duplicates don't affect it."""
    sketch = hll_sketch_agg(xxhash64(*SCHOOL_KEY), SKETCH_BITS).alias("sketch")
    return cleaned.dropna(subset=list(RETURN_KEY)).groupBy("lga", "year").agg(sketch)


def estimate_school_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct schools over a cube of LGA and year. Null marks a rolled-up dimension."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("lga", "year").agg(estimate.alias("schools"))


def estimate_ratio_quantiles(
    staged: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate student-teacher ratio quantiles per LGA and year, and per year with a null LGA."""
    ratio_col = "student_teacher_ratio"
    estimates = percentile_approx(
        ratio_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        staged.dropna(subset=["lga", "year", ratio_col])
        .groupingSets([["lga", "year"], ["year"]], "lga", "year")
        .agg(count("*").alias("row_count"), estimates.alias("estimates"))
        .select("lga", "year", "row_count", *quantile_cols)
    )


def sample_schools_for_inspection(
    current: DataFrame, year: int, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a sample of schools stratified by LGA and ownership, with a sampling ``weight``.

    Each stratum contributes ``ceil(stratum_size / one_in)`` schools. They are ranked by a hash of
    the seed and their key, so the sample is independent of input order.
    """
    stratum_cols = ["lga", "ownership"]
    sample_hash = xxhash64(lit(seed).cast("long"), *RETURN_KEY)
    schools = current.filter(col("year") == year).select(
        *stratum_cols, "school_name", "enrollment_total", sample_hash.alias("lot")
    )
    ranked = with_running_aggregates(
        schools,
        stratum_cols,
        ["lot", "school_name"],
        place=RunningAggregate(F.sum, lit(1)),
        stratum_size=RunningAggregate(F.sum, lit(1), "all"),
    )
    sample_size = ceil_divide(col("stratum_size"), one_in)
    return (
        ranked.filter(col("place") <= sample_size)
        .withColumn("weight", col("stratum_size") / sample_size)
        .drop("lot", "place")
    )
