"""Anomaly scores that help auditors find inflated or fabricated returns.

Each signal is scored by its surprisal: roughly the negative log of its frequency among returns.
Baselines are estimated from the returns themselves, and the score is the sum over all signals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    lower,
    sort_array,
    struct,
    when,
)

from starhouse.functions import robust
from starhouse.functions.numbers import positive_or_null, zero_if_null, safe_divide
from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.schemas import COUNT_COLUMNS, RETURN_KEY, SCHOOL_KEY
from starhouse.session import materialize

# Signals for a count far above the same school's other years, mapped to the count column.
JUMP_COLUMNS = {
    "enrollment_jump": "enrollment_total",
    "teachers_jump": "teachers_total",
    "classrooms_jump": "classrooms",
}
# Signals for an enrollment ratio that is an outlier for the school type, mapped to the denominator.
OUTLIER_RATIOS = {"odd_staffing": "teachers_total", "odd_class_size": "classrooms"}
# Boolean signals.
FLAGS = (
    "negative_count",
    "total_above_parts",
    "part_above_total",
    "round_figures",
    "repeats_last_return",
    "same_as_another_school",
)

# Minimum surprisal (about one return in twenty) for a signal to be listed in the reasons.
NOTABLE_THRESHOLD = 3.0
# Weight, in number of returns, of the global prior in each school type's norms.
PRIOR_PEER_COUNT = 30
_MIN_SPREAD = 0.05
# Additive smoothing, so that going from two teachers to three does not count as a jump.
_SMOOTHING = 3.0


def score_returns(current_returns: DataFrame) -> DataFrame:
    """Compute each current return's ``suspicion_score`` and notable ``reasons``, strongest first."""
    returns = _with_flags(materialize(_with_history(current_returns)))
    baselines = returns.agg(
        *(robust.spread(col(name), _MIN_SPREAD).alias(name) for name in JUMP_COLUMNS),
        *(avg(col(name).cast("int")).alias(name) for name in FLAGS),
        *(_norm_agg(name).alias(name) for name in OUTLIER_RATIOS),
    ).first()

    surprisals = {
        **{
            name: _surprisal(positive_or_null(col(name)) / baselines[name])
            for name in JUMP_COLUMNS
        },
        **{
            name: _surprisal(_peer_deviations(name, baselines[name]))
            for name in OUTLIER_RATIOS
        },
        **{name: when(col(name), -math.log(baselines[name] or 1)) for name in FLAGS},
    }
    scored = null_safe_join(
        returns, _compute_peer_norms(returns), ["peer_group"], "left"
    ).withColumns({name: zero_if_null(value) for name, value in surprisals.items()})
    signals = (
        struct(col(name).alias("size"), lit(name).alias("name")) for name in surprisals
    )
    notable = F.filter(
        array(*signals), lambda signal: signal["size"] >= NOTABLE_THRESHOLD
    )
    return scored.select(
        *RETURN_KEY,
        "source_file",
        "enrollment_total",
        "teachers_total",
        F.round(sum(map(col, surprisals)), 2).alias("suspicion_score"),
        array_join(sort_array(notable, asc=False)["name"], ", ").alias("reasons"),
    )


def _with_history(current_returns: DataFrame) -> DataFrame:
    """Compare each return with the same school's two preceding and two following returns."""
    school_window = Window.partitionBy(*SCHOOL_KEY).orderBy("year")

    def log_ratio_to_median(column: str) -> Column:
        neighbours = array(
            *(lag(column, offset).over(school_window) for offset in (-2, -1, 1, 2))
        )
        sorted_counts = sort_array(F.filter(neighbours, lambda x: x > 0))
        median = get(
            sorted_counts, floor((array_size(sorted_counts) - 1) / 2).cast("int")
        )
        return log((positive_or_null(col(column)) + _SMOOTHING) / (median + _SMOOTHING))

    counts = struct(*COUNT_COLUMNS)
    enrollment = col("enrollment_total")
    return current_returns.select(
        *RETURN_KEY,
        "source_file",
        *COUNT_COLUMNS,
        lower("school_type").alias("peer_group"),
        (counts == lag(counts).over(school_window)).alias("repeats_last_return"),
        *(
            log_ratio_to_median(column).alias(name)
            for name, column in JUMP_COLUMNS.items()
        ),
        *(
            log(safe_divide(enrollment, col(divisor))).alias(name)
            for name, divisor in OUTLIER_RATIOS.items()
        ),
    )


def _with_flags(returns: DataFrame) -> DataFrame:
    enrollment, boys, girls, teachers, male_teachers, female_teachers, _ = map(
        col, COUNT_COLUMNS
    )
    match_keys = ["lga", "year", *COUNT_COLUMNS]
    duplicates = (
        returns.groupBy(*match_keys)
        .count()
        .filter((col("count") > 1) & (enrollment > 0))
    )
    max_enrollment_part = greatest(boys, girls)
    max_teacher_part = greatest(male_teachers, female_teachers)
    flags = {
        "negative_count": least(*COUNT_COLUMNS) < 0,
        "total_above_parts": (enrollment - boys > girls)
        | (teachers - male_teachers > female_teachers),
        "part_above_total": (max_enrollment_part > enrollment)
        | (max_teacher_part > teachers),
        "round_figures": (enrollment > 0) & (enrollment % 50 == 0) & (girls % 10 == 0),
        "repeats_last_return": col("repeats_last_return"),
        "same_as_another_school": col("count").isNotNull(),
    }
    return null_safe_join(
        returns, broadcast_if_small(duplicates), match_keys, "left"
    ).withColumns({name: flags[name].eqNullSafe(True) for name in FLAGS})


def _compute_peer_norms(returns: DataFrame) -> DataFrame:
    """Compute the ``_norm_agg`` statistics of each ratio per school type."""
    norms = (_norm_agg(name).alias(f"{name}_norm") for name in OUTLIER_RATIOS)
    return broadcast_if_small(returns.groupBy("peer_group").agg(*norms))


def _norm_agg(name: str) -> Column:
    ratio = col(name)
    centre = robust.centre(ratio)
    spread = robust.spread(ratio, _MIN_SPREAD)
    return struct(
        count(ratio).alias("peers"), centre.alias("centre"), spread.alias("spread")
    )


def _peer_deviations(name: str, global_norm: Row) -> Column:
    """Return a robust z-score within the school type, shrinking rare types to the global norm."""
    peer_norm = col(f"{name}_norm")
    weight = peer_norm["peers"] / (peer_norm["peers"] + PRIOR_PEER_COUNT)
    centre, spread = (
        weight * peer_norm[key] + (1 - weight) * global_norm[key]
        for key in ("centre", "spread")
    )
    return (col(name) - centre) / spread


def _surprisal(z_score: Column) -> Column:
    """Return surprisal under Student's t (df=4), whose heavy tails stop one signal dominating."""
    return 2.5 * log1p(z_score * z_score / 4)
