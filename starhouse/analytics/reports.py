"""The three standard reports over the three-domain fact table.

The first two rank the output of ``compute_lga_metrics``. Input facts must already include
``lga_name`` and may be in expanded or counted form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starhouse.functions.numbers import (
    coalesce_add,
    null_if_zero,
    round_half_up,
    to_billions,
)
from starhouse.operators.facts import Domains, row_multiplicity, counted_metrics
from starhouse.operators.ordering import descending, repeat_rows


def compute_lga_metrics(facts: DataFrame, area: str = "lga_name") -> DataFrame:
    """Compute each LGA's ``total_students`` and ``mean_ratio``, which skips rows with no teachers."""
    pupils = col("enrollment_total")
    weight = row_multiplicity(facts)
    ratio = pupils / null_if_zero(col("teachers_total"))
    return facts.groupBy(area).agg(
        F.sum(pupils * weight).alias("total_students"),
        (F.sum(ratio * weight) / F.sum(when(ratio.isNotNull(), weight))).alias(
            "mean_ratio"
        ),
    )


def compute_lga_metrics_from_domains(domains: Domains) -> DataFrame:
    """Compute the same result as ``compute_lga_metrics`` without building the row-grain fact.

    The fact's join fan-out repeats every school in an LGA equally, which scales the sum and leaves
    the mean unchanged. Each domain can therefore be aggregated to one row per LGA before joining.
    """
    school_metrics = compute_lga_metrics(
        domains["education"].withColumnRenamed("lga", "lga_name")
    )
    fan_out = counted_metrics(
        {name: domains[name] for name in ("health", "revenue")}, measures=[]
    )
    return (
        school_metrics.join(fan_out, "lga_name")
        .withColumn("total_students", col("total_students") * col("copies"))
        .drop("copies")
    )


def get_top_lgas(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` LGAs with the most students."""
    totals = metrics.select("lga_name", "total_students")
    return totals.orderBy(*descending("total_students"), "lga_name").limit(k)


def pupil_teacher_ratio(metrics: DataFrame) -> DataFrame:
    """Return each LGA's mean pupil-teacher ratio to one decimal, in descending order."""
    ratio = round_half_up(col("mean_ratio"), 1).alias("pupil_teacher_ratio")
    return metrics.select("lga_name", ratio).orderBy(
        *descending("pupil_teacher_ratio"), "lga_name"
    )


def health_vs_revenue(facts: DataFrame) -> DataFrame:
    """Return health staff and revenue for every fact row, sorted by ascending staff count."""
    row_counts = facts.groupBy(
        "lga_name",
        coalesce_add("doctors", "nurses").alias("health_staff"),
        to_billions(col("total_revenue")).alias("revenue_billions"),
    ).agg(F.sum(row_multiplicity(facts)).alias("times"))
    return repeat_rows(
        row_counts, "times", ["health_staff", "lga_name", "revenue_billions"]
    )
