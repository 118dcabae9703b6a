"""Fuzzy matching and correction of misspelt names, which are the records' only natural keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    monotonically_increasing_id,
    struct,
)

from starhouse.functions.text import has_text, normalise_name
from starhouse.operators.components import with_component
from starhouse.operators.dimensions import lga_members
from starhouse.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from starhouse.operators.spelling import nearest_matches, one_edit_links
from starhouse.operators.staging import clean_and_deduplicate, clean_text
from starhouse.schemas import SCHOOL_KEY
from starhouse.session import materialize


def suggest_lgas(
    landed: Iterable[DataFrame], register: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each cleaned LGA name missing from the register, with its closest match, if any.

    Matching is case-insensitive. Ties are broken by registered name in ascending order.
    """
    raw_names = lga_members(landed).filter(has_text("lga_name"))
    unmatched = materialize(
        raw_names.select(normalise_name("lga_name").alias("lga"))
        .distinct()
        .join(register, col("lga") == col("lga_name"), "left")
        .filter(col("lga_key").isNull())
        .select("lga", lower("lga").alias("text"))
    )
    registered = register.withColumn("text", lower("lga_name"))
    best_matches = (
        nearest_matches(unmatched, registered, max_edits)
        .join(registered.withColumnRenamed("text", "known"), "known")
        .groupBy("text")
        .agg(F.min(struct("distance", "lga_name", "lga_key")).alias("best"))
    )
    return unmatched.join(best_matches, "text", "left").select(
        "lga",
        col("best.lga_name").alias("suggested_name"),
        col("best.lga_key").alias("suggested_key"),
        col("best.distance").cast("long").alias("distance"),
    )


def find_lga_corrections(
    landed: Sequence[DataFrame], register: DataFrame, min_count_ratio: int = 5
) -> DataFrame:
    """Return the corrections that are safe to apply, as ``lga`` and ``suggested_name`` pairs.

    A real LGA missing from the register may have a name similar to a registered one. A name is
    therefore only treated as a misspelling if the registered name appears in at least
    ``min_count_ratio`` times as many landed rows.
    """
    raw_counts = union_by_name(df.select("lga") for df in landed).groupBy("lga").count()
    counts = materialize(
        clean_text(raw_counts).groupBy("lga").agg(F.sum("count").alias("uses"))
    )
    return (
        suggest_lgas(landed, register)
        .join(counts, "lga")
        .join(counts.toDF("suggested_name", "registered_uses"), "suggested_name")
        .filter(col("registered_uses") >= min_count_ratio * col("uses"))
        .select("lga", "suggested_name")
    )


def apply_lga_corrections(
    staged: Mapping[str, DataFrame], corrections: DataFrame
) -> dict[str, DataFrame]:
    """Apply ``find_lga_corrections`` output to each domain's staged rows. No rows are dropped."""
    corrections = broadcast_if_small(corrections)
    return {
        domain: null_safe_join(df, corrections, ["lga"], "left")
        .withColumn("lga", coalesce("suggested_name", "lga"))
        .drop("suggested_name")
        for domain, df in staged.items()
    }


def group_school_spellings(landed: DataFrame) -> DataFrame:
    """Cluster each LGA's school names into components connected by single edits, ignoring case."""
    names = clean_and_deduplicate(landed.select(*SCHOOL_KEY)).distinct()
    # The IDs depend on partitioning and row order, so materialize them before reuse.
    nodes = materialize(names.withColumn("node", monotonically_increasing_id())).filter(
        (col("lga") != "") & (col("school_name") != "")
    )
    texts = nodes.select(
        "node", col("lga").alias("scope"), lower("school_name").alias("text")
    )
    members = with_component(nodes, one_edit_links(texts))
    clusters = members.groupBy("component").agg(
        F.min("school_name").alias("group_name"), count("*").alias("group_size")
    )
    return null_safe_join(members, clusters, ["component"]).select(
        *SCHOOL_KEY, "group_name", "group_size"
    )
