"""Allocation of teachers and funding across public schools and LGAs for a single year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    when,
)

from starhouse.functions.numbers import (
    positive_or_null,
    zero_if_null,
    ceil_divide,
    int_divide,
)
from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.operators.ordering import RunningAggregate, with_running_aggregates
from starhouse.schemas import SCHOOL_KEY
from starhouse.session import materialize


@dataclass(frozen=True)
class PlanningNorms:
    """Target number of pupils per teacher and per classroom."""

    pupils_per_teacher: int = 25
    pupils_per_classroom: int = 40


@dataclass(frozen=True)
class GrantRules:
    """Grant limits: a fund of ``average`` per school, with grants from ``floor`` to ``ceiling``."""

    average: float = 1_000_000
    floor: float = 500_000
    ceiling: float = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.floor <= self.average <= self.ceiling:
            raise ValueError(
                "The average grant must lie between the floor and the ceiling."
            )


def filter_public_schools(current: DataFrame, year: int) -> DataFrame:
    """Filter current returns to the planning scope: public schools with pupils in ``year``."""
    return current.filter(_is_in_planning_scope(year))


def teachers_short(year: int, norms: PlanningNorms = PlanningNorms()) -> Column:
    """Return a school's teacher shortfall, or null if it is out of scope or has no valid count."""
    surplus = _surplus("teachers_total", norms.pupils_per_teacher)
    return when(
        _is_in_planning_scope(year) & surplus.isNotNull(),
        zero_if_null(positive_or_null(-surplus)),
    )


def compute_shortfall(
    schools: DataFrame, norms: PlanningNorms = PlanningNorms()
) -> DataFrame:
    """Sum teacher and classroom shortfalls per LGA, without netting off other schools' surplus."""
    teacher_surplus = _surplus("teachers_total", norms.pupils_per_teacher)
    classroom_surplus = _surplus("classrooms", norms.pupils_per_classroom)
    measures = {
        "teachers_short": -teacher_surplus,
        "teachers_spare": teacher_surplus,
        "classrooms_short": -classroom_surplus,
    }
    sums = (
        zero_if_null(F.sum(positive_or_null(value))).alias(name)
        for name, value in measures.items()
    )
    return schools.groupBy("lga").agg(count("*").alias("schools"), *sums)


def project_teacher_demand(
    schools: DataFrame, projections: DataFrame, norms: PlanningNorms = PlanningNorms()
) -> DataFrame:
    """Project next year's teacher demand and required hires per LGA.

    Schools without a projection fall back to current enrollment. Teachers can transfer within an
    LGA, so surpluses do offset shortfalls here. Schools without a valid teacher count are excluded.
    """
    projected = coalesce(rint("projected_enrollment").cast("long"), "enrollment_total")
    demand = zero_if_null(
        F.sum(ceil_divide(positive_or_null(projected), norms.pupils_per_teacher))
    )
    teachers = F.sum("teachers_total")
    return (
        schools.filter(col("teachers_total") >= 0)
        .join(projections, list(SCHOOL_KEY), "left")
        .groupBy("lga")
        .agg(
            F.sum("enrollment_total").alias("pupils"),
            F.sum(projected).alias("expected_pupils"),
            teachers.alias("teachers"),
            demand.alias("teachers_needed"),
            zero_if_null(positive_or_null(demand - teachers)).alias("teachers_to_hire"),
        )
    )


def plan_teacher_transfers(
    schools: DataFrame, norms: PlanningNorms = PlanningNorms()
) -> DataFrame:
    """Match surplus teachers to vacancies within the same LGA and school type, largest first.

    Separate running sums of surpluses and vacancies assign each school an interval. A sweep over
    the interval starts pairs the open surplus and vacancy intervals, and each overlap is a transfer.
    The cost therefore scales with the number of schools, not school pairs or individual teachers.
    """
    group_cols = ["lga", "school_type"]
    surplus = _surplus("teachers_total", norms.pupils_per_teacher)
    imbalances = schools.filter(col("school_type").isNotNull() & (surplus != 0)).select(
        *group_cols,
        "school_name",
        (surplus > 0).alias("gives"),
        F.abs(surplus).alias("posts"),
    )
    intervals = with_running_aggregates(
        imbalances,
        [*group_cols, "gives"],
        [desc("posts"), "school_name"],
        end=RunningAggregate(F.sum, col("posts")),
    ).withColumn("start", col("end") - col("posts"))

    interval = struct("end", "school_name")
    overlaps = with_running_aggregates(
        intervals,
        group_cols,
        ["start", "gives"],
        giver=RunningAggregate(F.max, when(col("gives"), interval)),
        taker=RunningAggregate(F.max, when(~col("gives"), interval)),
    )
    transfers = overlaps.dropna(subset=["giver", "taker"]).select(
        *group_cols,
        col("giver.school_name").alias("from_school"),
        col("taker.school_name").alias("to_school"),
        (least("giver.end", "taker.end") - col("start")).alias("teachers_moved"),
    )
    return transfers.filter(col("teachers_moved") > 0)


def compute_school_budgets(
    revenue: DataFrame, year: int, revenue_divisor: int = 10
) -> DataFrame:
    """Compute ``lga_budget`` as a share of the year's staged revenue, keeping positive budgets."""
    budget = int_divide(F.sum("total_revenue"), revenue_divisor)
    budgets = (
        revenue.filter(col("year") == year)
        .groupBy("lga")
        .agg(budget.alias("lga_budget"))
    )
    return budgets.filter(col("lga_budget") > 0)


def apportion_budgets(schools: DataFrame, budgets: DataFrame) -> DataFrame:
    """Apportion each budget by enrollment in whole units, using the largest remainder method."""
    schools = materialize(schools.select(*SCHOOL_KEY, "enrollment_total"))
    lga_enrollment = schools.groupBy("lga").agg(
        F.sum("enrollment_total").alias("pupils")
    )
    lga_totals = broadcast_if_small(lga_enrollment.join(budgets, "lga"))
    # The product can overflow a 64-bit integer.
    numerator = col("lga_budget").cast("decimal(19,0)") * col("enrollment_total")
    quotas = null_safe_join(schools, lga_totals, ["lga"]).withColumns(
        {
            "whole": int_divide(numerator, col("pupils")),
            "remainder": numerator % col("pupils"),
        }
    )
    ranked = with_running_aggregates(
        quotas,
        ["lga"],
        [desc("remainder"), "school_name"],
        place=RunningAggregate(F.sum, lit(1)),
        handed_out=RunningAggregate(F.sum, col("whole"), "all"),
    )
    gets_extra_unit = col("place") <= col("lga_budget") - col("handed_out")
    amount = col("whole") + gets_extra_unit.cast("long")
    return ranked.select(*schools.columns, "lga_budget", amount.alias("amount"))


def allocate_capped_grants(
    schools: DataFrame, rules: GrantRules = GrantRules()
) -> DataFrame:
    """Allocate the whole fund at a uniform per-pupil rate, subject to the floor and ceiling."""
    schools = materialize(schools.select(*SCHOOL_KEY, "enrollment_total"))
    unclamped_grant = col("enrollment_total") * _solve_spending_rate(schools, rules)
    grant = least(greatest(unclamped_grant, lit(rules.floor)), lit(rules.ceiling))
    return schools.withColumn("grant_amount", grant)


def allocate_equalization_grants(
    totals: DataFrame, year: int, fund_pct: float = 5
) -> DataFrame:
    """Raise the poorest LGAs to the highest common revenue per pupil that the fund allows.

    The fund is ``fund_pct`` percent of the LGAs' revenue and is allocated by water-filling. With
    LGAs sorted by revenue per pupil, each prefix gives a candidate level, and the minimum is the
    level that is feasible for all.
    """
    pupils = col("pupils")
    revenue = col("revenue").cast("double")
    is_eligible = (col("year") == year) & (pupils > 0) & (revenue >= 0)
    lgas = materialize(totals.filter(is_eligible).select("lga", "pupils", "revenue"))
    running_totals = with_running_aggregates(
        lgas,
        [],
        [revenue / pupils, "lga"],
        their_pupils=RunningAggregate(F.sum, pupils),
        their_revenue=RunningAggregate(F.sum, revenue),
        all_revenue=RunningAggregate(F.sum, revenue, "all"),
    )
    fund = col("all_revenue") * fund_pct / 100
    candidate_levels = (col("their_revenue") + fund) / col("their_pupils")
    target_level = running_totals.agg(F.min(candidate_levels)).first()[0] or 0.0
    return lgas.withColumn(
        "grant_amount", greatest(target_level * pupils - revenue, lit(0.0))
    )


def _solve_spending_rate(schools: DataFrame, rules: GrantRules) -> float:
    """Solve for the per-pupil rate in one sorted pass instead of an iterative search.

    Spending above the floors is piecewise linear: ``fixed + pupils * rate``, where ``pupils`` is
    the enrollment of schools between the floor and ceiling. Both coefficients change only at
    breakpoints where a school reaches a limit.
    """
    enrollment = col("enrollment_total")

    def build_breakpoint(limit: float, sign: int) -> Column:
        return struct(
            (limit / enrollment).alias("rate"),
            (sign * enrollment).alias("pupils"),
            lit(-sign * float(limit)).alias("fixed"),
        )

    breakpoints = (
        schools.select(
            inline(
                array(
                    build_breakpoint(rules.floor, 1),
                    build_breakpoint(rules.ceiling, -1),
                )
            )
        )
        .groupBy("rate")
        .agg(F.sum("pupils").alias("pupils"), F.sum("fixed").alias("fixed"))
    )
    coefficients = {
        name: RunningAggregate(F.sum, col(name)) for name in ("pupils", "fixed")
    }
    segments = with_running_aggregates(breakpoints, [], ["rate"], **coefficients)
    fund_above_floors = schools.count() * float(rules.average - rules.floor)
    candidate_rate = try_divide(fund_above_floors - col("fixed"), "pupils")
    candidate_segments = segments.filter(candidate_rate >= col("rate"))
    return candidate_segments.agg(max_by(candidate_rate, "rate")).first()[0] or 0.0


def _is_in_planning_scope(year: int) -> Column:
    is_eligible = (col("ownership") == "Public") & (col("enrollment_total") > 0)
    return (col("year") == year) & is_eligible


def _surplus(resource_col: str, pupils_per_unit: int) -> Column:
    """Return a school's actual minus required count, or null if its count is null or negative."""
    required = ceil_divide(col("enrollment_total"), pupils_per_unit)
    return when(col(resource_col) >= 0, col(resource_col) - required)
