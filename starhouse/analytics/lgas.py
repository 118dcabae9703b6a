"""Yearly cross-domain comparisons of local government areas (LGAs). Inputs are staged rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from starhouse.functions.numbers import safe_divide
from starhouse.operators.joins import null_safe_join, union_by_name
from starhouse.operators.neighbours import nearest_neighbours
from starhouse.operators.ordering import (
    RunningAggregate,
    top_k_per_group,
    with_positions,
    with_running_aggregates,
)
from starhouse.session import materialize

LGA_YEAR = ["lga", "year"]

# For each domain, maps the name of a yearly total to the staged column it sums.
DOMAIN_TOTALS = {
    "education": {"pupils": "enrollment_total", "teachers": "teachers_total"},
    "health": {"health_staff": "health_staff"},
    "revenue": {"revenue": "total_revenue"},
}


def compute_yearly_totals(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each domain's totals per LGA and year. Totals are null where a domain has no values.

    Unioning the domains needs one aggregation, whereas outer joins would each need a shuffle.
    """
    unioned = union_by_name(
        df.select(
            *LGA_YEAR,
            *(col(c).alias(name) for name, c in DOMAIN_TOTALS[domain].items()),
        )
        for domain, df in staged.items()
    )
    sums = (
        F.sum(name).alias(name) for domain in staged for name in DOMAIN_TOTALS[domain]
    )
    return unioned.dropna(subset=LGA_YEAR).groupBy(*LGA_YEAR).agg(*sums)


def build_scorecard(totals: DataFrame) -> DataFrame:
    """Add three ratios to ``compute_yearly_totals`` output, ranked per year; 1 is highest need."""
    pupils = col("pupils")
    ratios = totals.withColumns(
        {
            "pupils_per_teacher": safe_divide(pupils, col("teachers")),
            "staff_per_1000_pupils": safe_divide(1000.0 * col("health_staff"), pupils),
            "revenue_per_pupil": safe_divide(col("revenue"), pupils),
        }
    )
    rank_measures = {
        "teaching_rank": -col("pupils_per_teacher"),
        "health_rank": col("staff_per_1000_pupils"),
        "revenue_rank": col("revenue_per_pupil"),
    }
    return _with_yearly_ranks(ratios, rank_measures, col("below") + 1)


def compute_staffing_correlation(totals: DataFrame, min_lgas: int = 3) -> DataFrame:
    """Compute yearly Pearson and Spearman correlations between LGA health staff and revenue."""
    ranked = _with_yearly_ranks(
        _select_staff_and_revenue(totals),
        {"staff_rank": col("health_staff"), "revenue_rank": col("revenue")},
        col("below") + (col("at") + 1) / 2,
    )

    def safe_corr(x: str, y: str) -> Column:
        is_defined = (
            (count("*") >= min_lgas) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        )
        return when(
            is_defined, safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    return ranked.groupBy("year").agg(
        count("*").alias("lga_count"),
        safe_corr("health_staff", "revenue").alias("linear_correlation"),
        safe_corr("staff_rank", "revenue_rank").alias("rank_correlation"),
    )


def assign_pareto_tiers(totals: DataFrame, tiers: int = 3) -> DataFrame:
    """Return the LGAs on the first ``tiers`` Pareto fronts, minimising health staff and revenue.

    With distinct points sorted by staff and then revenue, a point is dominated if and only if an
    earlier one has equal or lower revenue. Each tier therefore needs one running minimum and no
    pairwise comparisons.
    """
    lgas = materialize(_select_staff_and_revenue(totals))
    key_cols = ["year", "health_staff", "revenue"]
    # Among LGAs with equal staff, only the lowest ``tiers`` distinct revenues can qualify.
    candidates = top_k_per_group(
        lgas.select(*key_cols).distinct(), key_cols[:2], ["revenue"], tiers
    )
    points = candidates.select(*key_cols, lit(None).cast("long").alias("tier"))
    for tier in range(1, tiers + 1):
        unassigned_revenue = when(col("tier").isNull(), col("revenue"))
        running_min = RunningAggregate(F.min, unassigned_revenue, "before")
        is_non_dominated = col("lowest").isNull() | (col("revenue") < col("lowest"))
        points = with_running_aggregates(
            points, ["year"], key_cols[1:], lowest=running_min
        ).select(
            *key_cols, coalesce("tier", when(is_non_dominated, tier)).alias("tier")
        )
    return null_safe_join(lgas, points.dropna(subset="tier"), key_cols)


def compute_resource_inequality(totals: DataFrame) -> DataFrame:
    """Measure yearly inequality in teachers, health staff and revenue per pupil across LGAs.

    ``gini`` is 0 if all LGAs have the same amount per pupil and approaches 1 if one has everything.
    ``move_pct`` is the Hoover index: the percentage that must be redistributed to reach equality.
    Both are derived from running sums along the Lorenz curve, avoiding pairwise comparisons.
    """
    # Total revenue across all LGAs can overflow a 64-bit integer.
    pupils = col("pupils")
    amount = col("amount").cast("double")
    resources = ["teachers", "health_staff", "revenue"]
    unpivoted = totals.unpivot([*LGA_YEAR, "pupils"], resources, "resource", "amount")
    lorenz_curve = with_running_aggregates(
        unpivoted.filter((pupils > 0) & (amount >= 0)),
        ["year", "resource"],
        [amount / pupils, "lga"],
        reached=RunningAggregate(F.sum, amount),
        all_amounts=RunningAggregate(F.sum, amount, "all"),
        all_pupils=RunningAggregate(F.sum, pupils, "all"),
    )
    pupil_share = pupils / col("all_pupils")
    resource_share = safe_divide(amount, col("all_amounts"))
    cumulative_share = safe_divide(col("reached"), col("all_amounts"))
    return lorenz_curve.groupBy("year", "resource").agg(
        count("*").alias("lga_count"),
        (1 - F.sum(pupil_share * (2 * cumulative_share - resource_share))).alias(
            "gini"
        ),
        (50 * F.sum(F.abs(resource_share - pupil_share))).alias("move_pct"),
    )


def find_nearest_peers(totals: DataFrame, year: int, k: int = 5) -> DataFrame:
    """Find each LGA's ``k`` nearest neighbours by its four log-transformed totals for ``year``."""
    measures = [name for names in DOMAIN_TOTALS.values() for name in names]
    valid_totals = (
        totals.filter(col("year") == year).dropna().filter(least(*measures) > 0)
    )
    points = valid_totals.withColumns({name: log(name) for name in measures})
    return nearest_neighbours(points, "lga", measures, k).withColumnRenamed(
        "neighbour", "peer_lga"
    )


def compute_health_capacity(health: DataFrame) -> DataFrame:
    """Aggregate facility counts by type, staff and beds per LGA and year."""
    hospitals, phcs = (
        count_if(col("facility_type") == kind) for kind in ("Hospital", "PHC")
    )
    return (
        health.dropna(subset=LGA_YEAR)
        .groupBy(*LGA_YEAR)
        .agg(
            hospitals.alias("hospitals"),
            phcs.alias("phcs"),
            (count("*") - hospitals - phcs).alias("other_facilities"),
            F.sum("doctors").alias("doctors"),
            F.sum("nurses").alias("nurses"),
            F.sum("bed_capacity").alias("beds"),
            count_if(col("doctors") == 0).alias("without_doctor"),
        )
        .withColumn("beds_per_nurse", safe_divide(col("beds"), col("nurses")))
    )


def _select_staff_and_revenue(totals: DataFrame) -> DataFrame:
    return totals.select(*LGA_YEAR, "health_staff", "revenue").dropna()


def _with_yearly_ranks(
    df: DataFrame, measures: Mapping[str, Column], rank: Column
) -> DataFrame:
    """Add one column per measure by evaluating ``rank`` on the value's position within its year.

    The measures are unpivoted so that a single sort ranks them all.
    """
    measure_structs = (
        struct(lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    )
    unpivoted = materialize(df).select("*", inline(array(*measure_structs)))
    ranks = (F.max(when(col("measure") == name, rank)).alias(name) for name in measures)
    return (
        with_positions(unpivoted, ["year", "measure"], "value")
        .groupBy(*df.columns)
        .agg(*ranks)
    )
