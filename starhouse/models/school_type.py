"""Predict a school's type from its reported figures.

The model is Gaussian naive Bayes. It trains in a single aggregation, and unlike MLlib's version it
can skip missing values instead of imputing them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
)

from starhouse.functions.numbers import zero_if_null
from starhouse.models.traits import TRAITS, with_traits
from starhouse.schemas import SCHOOL_KEY

SCHOOL_TYPES = ("Primary", "Junior Secondary", "Senior Secondary")

# The share of girls does not predict the type, and single-sex schools would only add noise.
FEATURES = tuple(name for name in TRAITS if name != "girls_share")

_MIN_DEVIATION = 0.02
# Cap z-scores so that one mistyped value cannot dominate the other features.
_MAX_Z_SCORE = 4.0


def predict_school_type(current_df: DataFrame, year: int) -> DataFrame:
    """Predict the most likely type of each school in ``year``, training on earlier years only."""
    features_df = with_traits(current_df)
    training_df = features_df.filter(
        (col("year") < year) & col("school_type").isin(*SCHOOL_TYPES)
    )
    moments = (struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    # Safe to collect: at most one row for each of the three types.
    class_stats = (
        training_df.groupBy("school_type")
        .agg(count("*").alias("rows"), *moments)
        .collect()
    )

    usable_features = [
        name
        for name in FEATURES
        if all(row[name][0] is not None for row in class_stats)
    ]
    class_scores = [
        struct(
            _negative_log_likelihood(row, usable_features).alias("misfit"),
            lit(row.school_type).alias("label"),
        )
        for row in class_stats
    ]
    prediction = (
        array_min(array(*class_scores))["label"]
        if class_scores
        else lit(None).cast("string")
    )
    return features_df.filter(col("year") == year).select(
        *SCHOOL_KEY, "school_type", prediction.alias("predicted_type")
    )


def _negative_log_likelihood(stats: Row, features: list[str]) -> Column:
    """Compute a record's negative log-likelihood given one school type's statistics."""
    nll = lit(-math.log(stats.rows))
    for name in features:
        mean, stddev = stats[name]
        stddev = max(stddev, _MIN_DEVIATION)
        z_score = F.abs(col(name) - mean) / stddev
        capped_z = when(z_score > _MAX_Z_SCORE, _MAX_Z_SCORE).otherwise(z_score)
        nll += zero_if_null(capped_z * capped_z / 2 + math.log(stddev))
    return nll
