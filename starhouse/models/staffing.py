"""Predict a school's teacher count from its type and size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop, when

from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.schemas import SCHOOL_KEY

# Treat pupils and classrooms as collinear if their squared correlation is this close to one.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_staffing(training_df: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of teachers on pupils and classrooms for each school type.

    Returns the intercept ``base`` and the coefficients ``per_pupil`` and ``per_classroom``. With two
    predictors the solution follows from means and covariances, so one aggregation fits every type.
    Types with fewer than ``min_rows`` rows or no unique solution are dropped.
    """
    pupils = "enrollment_total"
    rooms = "classrooms"
    teachers = "teachers_total"
    var_p = var_pop(pupils)
    var_r = var_pop(rooms)
    cov_pr = covar_pop(pupils, rooms)
    cov_pt = covar_pop(pupils, teachers)
    cov_rt = covar_pop(rooms, teachers)
    determinant = var_p * var_r - cov_pr * cov_pr
    # Floating-point error can give a constant column non-zero variance, so check its range instead.
    both_vary = (F.min(pupils) < F.max(pupils)) & (F.min(rooms) < F.max(rooms))
    is_full_rank = both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_p * var_r)
    divisor = when((count("*") >= min_rows) & is_full_rank, determinant)
    per_pupil = (cov_pt * var_r - cov_rt * cov_pr) / divisor
    per_classroom = (cov_rt * var_p - cov_pt * cov_pr) / divisor
    intercept = avg(teachers) - per_pupil * avg(pupils) - per_classroom * avg(rooms)
    coefficients = training_df.groupBy("school_type").agg(
        intercept.alias("base"),
        per_pupil.alias("per_pupil"),
        per_classroom.alias("per_classroom"),
    )
    return coefficients.dropna(subset="base")


def predict_teachers(current_df: DataFrame, year: int) -> DataFrame:
    """Predict the teacher count of each school in ``year``, training on earlier years only."""
    pupils = col("enrollment_total")
    rooms = col("classrooms")
    valid_df = current_df.filter(
        col("school_type").isNotNull() & (pupils > 0) & (rooms > 0)
    )
    training_df = valid_df.filter((col("year") < year) & (col("teachers_total") > 0))
    coefficients = broadcast_if_small(fit_staffing(training_df))
    prediction = col("base") + col("per_pupil") * pupils + col("per_classroom") * rooms
    return null_safe_join(
        valid_df.filter(col("year") == year), coefficients, ["school_type"], "left"
    ).select(
        *SCHOOL_KEY,
        "school_type",
        "teachers_total",
        prediction.alias("expected_teachers"),
    )
