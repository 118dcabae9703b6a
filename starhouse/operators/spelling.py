"""Exact edit-distance matching using symmetric deletion, without a cross join.

Strings within a few edits of each other become equal after deleting a few characters from each.
These deletion variants serve as blocking keys: only strings that share one are compared. Block
size is bounded by string length and alphabet size, regardless of the number of strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from starhouse.operators.joins import spread, union_by_name
from starhouse.session import materialize

# Longer strings have too many two-character deletion variants, so they use segment keys instead.
LONG_TEXT_THRESHOLD = 64


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Build edges connecting strings in the same scope that are at most one edit apart.

    ``texts`` has columns ``node``, ``scope`` and ``text``. Matching strings link to a shared hub
    node rather than pairwise, so the edges are intended for finding connected components.
    """
    variants = (
        spread(texts, "node")
        .withColumn("position", explode(sequence(lit(1), F.length("text") + 1)))
        .withColumn("form", _delete_char_at(col("text"), col("position")))
        .select(
            "node",
            when(col("position") <= F.length("text"), col("position")).alias("deleted"),
            # Hash each variant to 128 bits to avoid shuffling long strings once per character.
            xxhash64("scope", "form").alias("high"),
            xxhash64("form", "scope").alias("low"),
        )
    )
    # Strings that share a variant match if the same position was deleted, or if the variant is
    # itself an input string, which then sorts first.
    variant_window = Window.partitionBy("high", "low").orderBy("deleted")
    unedited_node = F.min(when(col("deleted").isNull(), col("node"))).over(
        variant_window
    )
    hub = coalesce(unedited_node, F.min("node").over(variant_window.rangeBetween(0, 0)))
    return variants.select("node", hub.alias("hub")).filter(col("node") != col("hub"))


def nearest_matches(
    texts: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``close_matches`` rows needed to find each string's nearest reference strings.

    Most misspellings are a single edit, and each extra edit multiplies the number of join keys.
    The threshold therefore increases one edit at a time, and only for unmatched strings.
    """
    matches = []
    for distance in range(min(max_distance, 1), max_distance + 1):
        matches.append(materialize(close_matches(texts, reference, distance)))
        texts = texts.join(matches[-1], "text", "left_anti")
    return union_by_name(matches)


def close_matches(
    texts: DataFrame, reference: DataFrame, max_distance: int
) -> DataFrame:
    """Find all pairs of input and reference strings within ``max_distance`` edits.

    Both inputs have a ``text`` column. Returns ``text``, ``known`` (the reference string) and
    ``distance``.
    """
    texts, reference = (
        spread(df.select("text").distinct(), "text") for df in (texts, reference)
    )
    length = F.length("text")
    index = union_by_name(
        [
            _deletion_keys(
                reference.filter(length <= LONG_TEXT_THRESHOLD), max_distance
            ),
            _segment_keys(
                reference.filter(length > LONG_TEXT_THRESHOLD), max_distance, slack=0
            ),
        ]
    )
    short_queries = texts.filter(length <= LONG_TEXT_THRESHOLD + max_distance)
    long_queries = texts.filter(length > LONG_TEXT_THRESHOLD - max_distance)
    probes = union_by_name(
        [
            _deletion_keys(short_queries, max_distance),
            _segment_keys(long_queries, max_distance, slack=max_distance),
        ]
    )
    # Force a sort-merge join: Spark's size estimate ignores explode and could trigger a broadcast.
    return (
        probes.join(index.withColumnRenamed("text", "known").hint("merge"), "key")
        .groupBy("text", "known")
        .agg(levenshtein("text", "known", max_distance).alias("distance"))
        .filter(col("distance") >= 0)
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at ``position``. The position just past the end is a no-op."""
    return overlay(text, lit(""), position, 1)


def _deletion_keys(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a key for each way to delete up to ``max_deletions`` characters, left to right."""
    variants = texts.withColumns({"form": col("text"), "position": lit(1)})
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "position", explode(sequence("position", F.length("form") + 1))
        ).withColumn("form", _delete_char_at(col("form"), col("position")))
    return variants.select("text", xxhash64("form").alias("key"))


def _segment_keys(texts: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Generate keys for ``max_edits + 1`` segments, at least one of which must remain unedited.

    ``slack`` adds keys for string lengths and segment offsets that differ by up to that amount.
    """
    num_segments = max_edits + 1
    offsets = sequence(lit(-slack), lit(slack))
    length = F.length("text") + col("stretch")
    start, end = (
        floor(length * (col("segment") + boundary) / num_segments)
        for boundary in (0, 1)
    )
    segment_text = substr("text", start + col("shift") + 1, end - start)
    return (
        texts.withColumn("segment", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("stretch", explode(offsets))
        .withColumn("shift", explode(offsets))
        .select("text", xxhash64(length, "segment", segment_text).alias("key"))
    )
