"""Exact deduplication using counting quotient filters.

Each partition counts its document fingerprints in one filter per fingerprint range, and the filters
are then merged by range. A document whose fingerprint occurs once is unique. Only the remaining
candidates are compared byte by byte, in an aggregation that shuffles one text per task for each
duplicate group, regardless of the group's size.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
)

from starhouse.llm.batches import find_runs
from starhouse.llm.frames import salted_join_groups, filter_by_row_keys, row_key
from starhouse.llm.quotient_filter import QuotientFilter
from starhouse.operators.joins import broadcast_if_small
from starhouse.session import materialize_with_metric

Normaliser = Callable[[Column], Column]

FINGERPRINTS_PER_FILTER = 2**16
SPARE_BITS = 10
_FILTERS_PER_MERGE = 64


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return functools.reduce(
        lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser = remove_whitespace,
    id_col: str = "doc_id",
    text_col: str = "text",
    spare_bits: int = SPARE_BITS,
    fingerprints_per_filter: int = FINGERPRINTS_PER_FILTER,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ``normalise``, and the digest is computed on
    the normalised text. Each group keeps the longest original, breaking ties by smallest id. About
    one unique text in ``2**spare_bits`` is a false positive and is compared unnecessarily; neither
    that rate nor the filter size affects the results.

    Null text is treated as empty, and texts are never truncated. Null ids sort last. Rows that
    share an id are separate documents, and exactly one row per group is ``kept`` even if rows are
    identical. Extra columns are ignored, and empty input produces empty output.
    """
    flagged_df = _assign_duplicate_groups(
        docs_df, normalise, id_col, text_col, spare_bits, fingerprints_per_filter
    )
    return flagged_df.select(
        col("key.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser = remove_whitespace,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    flagged_df = _assign_duplicate_groups(
        docs_df, normalise, id_col, text_col, SPARE_BITS, FINGERPRINTS_PER_FILTER
    )
    return filter_by_row_keys(docs_df, flagged_df.filter("kept"), id_col, text_col)


def _assign_duplicate_groups(
    docs_df: DataFrame,
    normalise: Normaliser,
    id_col: str,
    text_col: str,
    spare_bits: int,
    fingerprints_per_filter: int,
) -> DataFrame:
    texts_df = docs_df.select(
        row_key(id_col, text_col).alias("key"),
        coalesce(text_col, lit("")).alias("text"),
    )
    content = coalesce(normalise(col("text")), lit("")).cast("binary")
    digests_df = texts_df.select("key", unhex(sha2(content, 256)).alias("digest"))
    indexed_df, row_count = materialize_with_metric(
        digests_df.withColumn("row", monotonically_increasing_id()), count("*")
    )

    range_bits = (row_count // fingerprints_per_filter).bit_length()
    fingerprint_bits = min(max(row_count.bit_length() + spare_bits, range_bits + 1), 60)
    first_60_bits = conv(substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    fingerprints_df = indexed_df.withColumn(
        "fingerprint", shiftright(first_60_bits, 60 - fingerprint_bits)
    )
    candidates_df = (
        salted_join_groups(
            fingerprints_df,
            _find_duplicate_fingerprints(
                fingerprints_df, fingerprint_bits - range_bits
            ),
            "fingerprint",
        )
        .groupBy("key", "digest")
        .agg(F.min("row").alias("row"))
    )

    sort_key = struct((-length("text")).alias("shortness"), "key", "row")
    groups_df = (
        texts_df.join(broadcast_if_small(candidates_df), "key")
        .groupBy("digest", content.alias("content"))
        .agg(count("*").alias("size"), F.min(sort_key).alias("best"))
        .drop("content")
    )
    is_unique = col("best").isNull()
    return salted_join_groups(indexed_df, groups_df, "digest", "left").select(
        "key",
        when(is_unique, col("key.id")).otherwise(col("best.key.id")).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("best.row"))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, low_bits: int
) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its count as ``size``.

    Fingerprints are grouped by their high bits (``range``); each filter stores the ``low_bits``.
    """

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [
            np.zeros(0, np.int64),
            *(batch["fingerprint"].to_numpy() for batch in batches),
        ]
        fingerprints, counts = np.unique(np.concatenate(arrays), return_counts=True)
        high, low = np.divmod(fingerprints, 1 << low_bits)
        starts, lengths = find_runs(high)
        filters = [
            QuotientFilter.of(low[start:stop], counts[start:stop], low_bits).to_bytes()
            for start, stop in zip(starts, starts + lengths)
        ]
        yield pa.record_batch(
            {"range": high[starts], "filter": pa.array(filters, pa.binary())}
        )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            high = batch["range"][0].as_py()
            for filter_bytes in batch["filter"]:
                pending.append(QuotientFilter.from_bytes(filter_bytes.as_py()))
                if len(pending) > _FILTERS_PER_MERGE:
                    pending = [QuotientFilter.merge(pending)]
        low, counts = QuotientFilter.merge(pending).items()
        counts_batch = pa.record_batch(
            {"fingerprint": (high << low_bits) | low, "size": counts}
        )
        yield counts_batch.filter(counts > 1)

    return (
        fingerprints_df.select("fingerprint")
        .mapInArrow(build_filters, "range long, filter binary")
        .groupBy("range")
        .applyInArrow(merge_filters, "fingerprint long, size long")
    )
