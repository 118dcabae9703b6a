"""Fact tables for the education and three-domain star schemas.

Two facts fan out: returns join to every school with the same name, and an LGA's schools join to
all its facilities and revenue rows. These also have a *counted* form, which holds each distinct
fact row once with its multiplicity in ``copies``. Reports accept either form; with the counted
form their cost scales with the input size rather than with the join output.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, struct, when

from starhouse.functions.periods import Period, period_key
from starhouse.functions.text import fits_width, has_text
from starhouse.operators.joins import skew_join, null_safe_join, union_by_name
from starhouse.operators.ordering import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)
from starhouse.schemas import (
    DOMAIN_MEASURES,
    FACT_EDUCATION,
    FACT_LGA_MONTH,
    FACT_METRICS,
    LGA_WIDTH,
    METRICS,
    SCHOOL_ATTRIBUTES,
)
from starhouse.session import materialize

Domains = Mapping[str, DataFrame]


class SchoolMatch(str, Enum):
    """How returns join to schools: on name, which can match several, or on all four attributes."""

    NAME = "name"
    FULL = "full"


def row_multiplicity(facts: DataFrame) -> Column:
    """Return the number of fact rows that each row represents."""
    return col("copies") if "copies" in facts.columns else lit(1).cast("long")


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join a fact table to ``dimensions``, a mapping of surrogate key name to dimension."""
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key)
    return fact


def lookup_lga(df: DataFrame, dim_lga: DataFrame) -> DataFrame:
    """Add ``lga_key``, dropping rows whose ``lga`` is not in the dimension."""
    return null_safe_join(df, dim_lga.withColumnRenamed("lga_name", "lga"), ["lga"])


def lookup_year(df: DataFrame, dim_year: DataFrame) -> DataFrame:
    """Add ``date_key``, dropping rows whose year is not in the dimension."""
    return df.join(dim_year, "year")


def lookup_school(
    returns: DataFrame, dim_school: DataFrame, match: SchoolMatch
) -> DataFrame:
    """Add ``school_key``, repeating a return for every school that it matches."""
    if SchoolMatch(match) is SchoolMatch.NAME:
        return skew_join(
            returns, dim_school.select("school_name", "school_key"), "school_name"
        )
    return null_safe_join(
        returns.withColumn("lga_name", col("lga")), dim_school, SCHOOL_ATTRIBUTES
    )


def lookup_keys(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add each dimension's surrogate key by joining on all of its attribute columns."""
    keyed = df.withColumn("lga_name", col("lga"))
    for key, dimension in dimensions.items():
        keyed = null_safe_join(
            keyed, dimension, [name for name in dimension.columns if name != key]
        )
    return keyed


def build_fact_education(
    staged: DataFrame, dimensions: Mapping[str, DataFrame], match: SchoolMatch
) -> DataFrame:
    """Replace staged natural keys with surrogate keys from ``dimensions``, indexed by key name."""
    keyed = lookup_lga(
        lookup_year(staged, dimensions["date_key"]), dimensions["lga_key"]
    )
    # Join schools last, so that the other joins run before the fan-out.
    return lookup_school(keyed, dimensions["school_key"], match).select(
        FACT_EDUCATION.schema.names
    )


def filter_to_period(domains: Domains, period: Period) -> dict[str, DataFrame]:
    """Filter each domain to the period's year, and revenue also to its exact month name."""
    year_domains = {
        name: df.filter(col("year") == period.year) for name, df in domains.items()
    }
    return {
        **year_domains,
        "revenue": year_domains["revenue"].filter(col("month") == period.month_name),
    }


def has_storable_lga(column: str = "lga") -> Column:
    """Return whether the name fits in the conformed LGA dimension."""
    return fits_width(column, LGA_WIDTH)


def filter_storable_lgas(domains: Domains) -> dict[str, DataFrame]:
    """Drop each domain's rows whose LGA name does not fit in the conformed dimension."""
    return {name: df.filter(has_storable_lga()) for name, df in domains.items()}


def join_domains(
    education: DataFrame, health: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Join education, health and revenue many-to-many on non-null ``lga``.

    The DataFrames must have no other column name in common.
    """
    health_revenue = materialize(skew_join(health, revenue.dropna(subset="lga"), "lga"))
    return skew_join(education, health_revenue, "lga")


def select_domain_measures(domains: Domains) -> dict[str, DataFrame]:
    """Select ``lga`` and the fact measures from each domain."""
    return {
        name: df.select("lga", *DOMAIN_MEASURES[name]) for name, df in domains.items()
    }


def counted_metrics(domains: Domains, measures: Sequence[str]) -> DataFrame:
    """Return the ``join_domains`` result in counted form, with only ``lga_name`` and ``measures``."""
    domain_counts = (
        df.groupBy("lga", *(m for m in DOMAIN_MEASURES[name] if m in measures)).agg(
            count("*").alias(name)
        )
        for name, df in domains.items()
    )
    joined = functools.reduce(
        lambda left, right: null_safe_join(left, right, ["lga"]), domain_counts
    )
    multiplicity = functools.reduce(operator.mul, map(col, domains))
    return joined.dropna(subset="lga").select(
        col("lga").alias("lga_name"), *measures, multiplicity.alias("copies")
    )


def with_period_key(df: DataFrame, period: Period) -> DataFrame:
    """Add the period's ``date_key``. The key is derived from the period, so no join is needed."""
    return df.withColumn("date_key", lit(period.key).cast("long"))


def metrics_without_ids(
    domains: Domains, dim_lga: DataFrame, period: Period
) -> DataFrame:
    """Build one period's row-grain fact without ids. Keys are looked up before the fan-out."""
    measures = select_domain_measures(domains)
    measures["revenue"] = with_period_key(
        lookup_lga(measures["revenue"], dim_lga), period
    )
    return join_domains(**measures).select("lga_key", "date_key", *METRICS)


class NumberedSources(NamedTuple):
    """Source rows with a row ``number``, and each LGA's row number range per domain."""

    rows: DataFrame
    areas: DataFrame


def number_sources(domains: Domains, first_id: int = 1) -> NumberedSources:
    """Number the source rows before the fan-out, and assign each LGA its starting ``fact_id``."""
    measures = select_domain_measures(domains)
    sources = union_by_name(
        df.withColumn("domain", lit(name)) for name, df in measures.items()
    )
    # The partition id is a tiebreaker that lets the sort split large groups of identical rows.
    sources = sources.withColumn("origin", spark_partition_id())
    numbered = with_row_number(sources, "number", ["lga", "domain", *METRICS, "origin"])

    def row_range_agg(name: str) -> Column:
        row_number = when(col("domain") == name, col("number"))
        return struct(
            F.min(row_number).alias("first"), count(row_number).alias("rows")
        ).alias(name)

    fact_count = functools.reduce(
        operator.mul, (col(name)["rows"] for name in measures)
    )
    lga_ranges = (
        numbered.groupBy("lga")
        .agg(*map(row_range_agg, measures))
        .dropna()
        .filter(fact_count > 0)
    )
    lga_ranges = with_running_aggregates(
        lga_ranges, [], ["lga"], reached=RunningAggregate(F.sum, fact_count)
    )
    return NumberedSources(
        numbered,
        materialize(
            lga_ranges.withColumn("fact_id", col("reached") - fact_count + first_id)
        ),
    )


def first_fact_keys(
    sources: NumberedSources, dim_lga: DataFrame, period: Period
) -> DataFrame:
    """Return the keys of each LGA's first fact row. Its other rows share the same foreign keys."""
    return with_period_key(lookup_lga(sources.areas, dim_lga), period)


def build_fact_metrics(
    sources: NumberedSources, dim_lga: DataFrame, period: Period
) -> DataFrame:
    """Build one period's row-grain fact with contiguous ids.

    A row's id offset within its LGA is a mixed-radix encoding of its three source row numbers.
    The join output is therefore never materialized or counted, only computed at write time.
    """
    join_inputs, offset = {}, lit(0)
    for name, measures in DOMAIN_MEASURES.items():
        domain_df = sources.rows.filter(col("domain") == name)
        number_column = f"{name}_number"
        join_inputs[name] = domain_df.select(
            "lga", *measures, col("number").alias(number_column)
        )
        offset = offset * col(name)["rows"] + col(number_column) - col(name)["first"]
    join_inputs["revenue"] = null_safe_join(
        join_inputs["revenue"], first_fact_keys(sources, dim_lga, period), ["lga"]
    )
    fact = join_domains(**join_inputs).withColumn("fact_id", col("fact_id") + offset)
    return fact.select(FACT_METRICS.schema.names)


def has_lga_month_key(domain: str) -> Column:
    """Return whether a staged row has the valid LGA and period that the LGA-month fact requires."""
    period_column = "year_month" if domain == "revenue" else "year"
    return has_text("lga") & has_storable_lga() & col(period_column).isNotNull()


def build_fact_lga_month(staged: Domains, dim_lga: DataFrame) -> DataFrame:
    """Build one fact row per LGA and month. Domains are pre-aggregated to avoid join fan-out."""

    def sum_measures(domain: str, *grain: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in DOMAIN_MEASURES[domain])
        return staged[domain].groupBy("lga", "year", *grain).agg(*sums)

    yearly = lookup_lga(
        sum_measures("education").join(sum_measures("health"), ["lga", "year"]), dim_lga
    )
    return (
        sum_measures("revenue", "year_month")
        .join(yearly, ["lga", "year"])
        .withColumn("date_key", period_key("year_month"))
        .select(FACT_LGA_MONTH.schema.names)
    )
