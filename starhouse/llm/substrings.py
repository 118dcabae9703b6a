"""Substring deduplication: remove passages that already appear in an earlier document.

Every window of consecutive words gets two Rabin-Karp hashes. One assigns it to a bucket and the
other identifies it within that bucket. The collision probability per window is under 1e-13 for up
to 64 GB of text, and under 1e-10 for 100 TB.

Each task emits each distinct window of a chunk once, with its smallest document id, so very common
passages do not skew the buckets. Windows are packed for the shuffle, at about nine bytes each.
Packing is only efficient while a chunk has many windows per bucket. A corpus that needs more
buckets than that is partitioned in two passes, as in a radix sort, so bucket size stays constant as
the corpus grows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, pmod, xxhash64

from starhouse.llm.batches import (
    SECOND_HASH_BASE,
    Words,
    iter_chunks,
    concat_ranges,
    find_runs,
    mix64,
    rolling_hashes,
)
from starhouse.operators.joins import union_by_name
from starhouse.session import get_shuffle_partitions

WINDOW_WORDS = 50
# Polynomial hashes modulo a power of two become collision-prone for windows much longer than this.
MAX_WINDOW_WORDS = 255
TEXT_BYTES_PER_BUCKET = 4 * 2**20
# With this many buckets, a chunk has about 40 windows per bucket.
FAN_OUT = 2**14
_CHUNK_BYTES = 4 * 2**20

_PACKED_SCHEMA = "bucket long, settled boolean, hashes binary, ids binary"
_RESULT_SCHEMA = (
    "id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every run of ``window_size`` words that also appears in a document with a smaller id.

    Returns each row's integer id, the remaining ``text``, ``n_words``, ``n_removed`` and the merged
    ``removed`` intervals of word positions, as ``[start, stop)``. Words are split on ASCII
    whitespace and compared without normalisation. Windows are matched against the original input,
    and a passage that only repeats within one document is kept. Whitespace in the remaining text is
    preserved. ``fan_out``, the maximum number of first-pass buckets, only affects partitioning.

    Null, empty and short texts are unchanged, and long ones are not truncated. Rows with a null id
    pass through and are excluded from matching. Rows that share an id are not matched against each
    other. Other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= window_size <= MAX_WINDOW_WORDS:
        raise ValueError(f"A window has from 1 to {MAX_WINDOW_WORDS} words.")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )
    with_id_df = texts.filter("id IS NOT NULL")
    null_id_df = texts.filter("id IS NULL")
    repeats_df = (
        _find_repeated_windows(with_id_df, window_size, fan_out)
        .groupBy("id")
        .agg(collect_list("hash").alias("repeated"))
    )

    def remove_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"]):
                yield _remove_flagged_windows(batch[rows], window_size)

    flagged_df = union_by_name(
        [with_id_df.join(repeats_df.hint("merge"), "id", "left"), null_id_df]
    )
    return flagged_df.mapInArrow(remove_windows, _RESULT_SCHEMA).withColumnRenamed(
        "id", id_col
    )


def _find_repeated_windows(
    texts: DataFrame, window_size: int, fan_out: int
) -> DataFrame:
    """Return the ``id`` and ``hash`` of each window also found in a document with a smaller id."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    target_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), 2 * n_partitions
    )
    n_sub_buckets = math.ceil(target_buckets / fan_out)
    n_buckets = math.ceil(target_buckets / n_sub_buckets)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], _CHUNK_BYTES, len(batch)):
                yield from _partition_windows(batch[rows], window_size, n_buckets)

    def split_bucket(rows: pa.Table) -> pa.Table:
        return _split_bucket(rows, n_sub_buckets)

    packed_df = texts.mapInArrow(partition_batches, _PACKED_SCHEMA)
    if n_sub_buckets > 1:
        salted_df = packed_df.withColumn(
            "share", pmod(xxhash64("hashes", "ids"), n_sub_buckets)
        )
        packed_df = salted_df.groupBy("bucket", "share").applyInArrow(
            split_bucket, _PACKED_SCHEMA
        )
    return packed_df.groupBy("bucket").applyInArrow(
        _find_repeats_in_bucket, "id long, hash long"
    )


def _partition_windows(
    docs: pa.RecordBatch, window_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's distinct windows by bucket, then its local repeats, marked ``settled``."""
    words = Words.of(docs["text"])
    counts = np.maximum(words.counts - window_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    word_hashes = words.hashes()
    hashes = rolling_hashes(word_hashes, starts, window_size).view(np.int64)
    ids = np.repeat(docs["id"].to_numpy(), counts)

    min_ids, distinct_mask = _min_id_per_hash(hashes, ids)
    bucket_keys = rolling_hashes(
        word_hashes, starts[distinct_mask], window_size, SECOND_HASH_BASE
    )
    yield _pack_buckets(
        bucket_keys, n_buckets, hashes[distinct_mask], min_ids[distinct_mask], False
    )
    is_repeat = ids > min_ids
    yield _pack_buckets(
        ids[is_repeat].view(np.uint64),
        n_buckets,
        hashes[is_repeat],
        ids[is_repeat],
        True,
    )


def _split_bucket(rows: pa.Table, n_sub_buckets: int) -> pa.Table:
    """Split one salted group of a bucket into sub-buckets, marking its repeats ``settled``."""
    hashes, ids, is_repeat = _flag_repeats(rows)
    bucket_keys = hashes.view(np.uint64)
    is_unresolved = ~is_repeat
    salted_keys = (bucket_keys + ids.view(np.uint64))[is_repeat]
    packed = pa.Table.from_batches(
        [
            _pack_buckets(
                bucket_keys[is_unresolved],
                n_sub_buckets,
                hashes[is_unresolved],
                ids[is_unresolved],
                False,
            ),
            _pack_buckets(
                salted_keys, n_sub_buckets, hashes[is_repeat], ids[is_repeat], True
            ),
        ]
    )
    return packed.set_column(
        0, "bucket", pc.add(packed["bucket"], rows["bucket"][0].as_py() * n_sub_buckets)
    )


def _min_id_per_hash(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id for each window's hash, and a mask selecting one window per hash."""
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    min_ids = np.empty_like(ids)
    distinct_mask = np.zeros(len(ids), bool)
    min_ids[order] = np.repeat(np.minimum.reduceat(ids[order], starts), counts)
    distinct_mask[order[starts]] = True
    return min_ids, distinct_mask


def _pack_buckets(
    bucket_keys: np.ndarray,
    n_buckets: int,
    hashes: np.ndarray,
    ids: np.ndarray,
    is_known_repeat: bool,
) -> pa.RecordBatch:
    """Pack windows into one row per bucket. Ids are stored as byte planes for better compression."""
    bucket = (mix64(bucket_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket, hashes = bucket[order], hashes[order]
    id_bytes = ids[order].view(np.uint8).reshape(-1, 8)
    starts, counts = find_runs(bucket)
    spans = [slice(start, start + count) for start, count in zip(starts, counts)]
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "settled": np.full(len(spans), is_known_repeat),
            "hashes": pa.array([hashes[span].tobytes() for span in spans], pa.binary()),
            "ids": pa.array(
                [id_bytes[span].T.tobytes() for span in spans], pa.binary()
            ),
        }
    )


def _find_repeats_in_bucket(rows: pa.Table) -> pa.Table:
    hashes, ids, is_repeat = _flag_repeats(rows)
    return pa.table({"id": ids[is_repeat], "hash": hashes[is_repeat]})


def _flag_repeats(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack windows into their hashes, document ids and a mask of known repeats."""
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.int64)
    planes = [
        np.frombuffer(ids, np.uint8).reshape(8, -1) for ids in rows["ids"].to_pylist()
    ]
    ids = np.hstack(planes).T.ravel().view(np.int64)
    is_repeat = np.repeat(
        rows["settled"].to_numpy(), [plane.shape[1] for plane in planes]
    )
    is_unresolved = ~is_repeat
    is_repeat[is_unresolved] = (
        ids[is_unresolved]
        > _min_id_per_hash(hashes[is_unresolved], ids[is_unresolved])[0]
    )
    return hashes, ids, is_repeat


def _remove_flagged_windows(docs: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    is_flagged = docs["repeated"].is_valid()
    flagged = docs.filter(is_flagged)
    words = Words.of(flagged["text"])
    word_hashes = words.hashes()

    texts = []
    removed = [[] for _ in range(len(docs))]
    for index, row in enumerate(pc.indices_nonzero(is_flagged).to_pylist()):
        doc_slice = slice(*words.bounds[index : index + 2])
        repeated_hashes = flagged["repeated"][index].values.to_numpy()
        intervals = _covered_intervals(
            word_hashes[doc_slice], repeated_hashes, window_size
        )
        # Removing a word also removes its trailing whitespace.
        begin, end = words.offsets[index : index + 2]
        edges = [
            begin,
            *np.append(words.starts[doc_slice], end)[intervals.ravel()],
            end,
        ]
        texts.append(
            b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2]))
        )
        removed[row] = list(map(tuple, intervals.tolist()))

    interval_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    return pa.record_batch(
        {
            "id": docs["id"],
            "text": pc.replace_with_mask(
                docs["text"], is_flagged, pa.array(texts, pa.string())
            ),
            "n_words": Words.of(docs["text"]).counts,
            "n_removed": pa.array(
                [sum(b - a for a, b in spans) for spans in removed], pa.int64()
            ),
            "removed": pa.array(removed, pa.list_(interval_type)),
        }
    )


def _covered_intervals(
    word_hashes: np.ndarray, repeated_hashes: np.ndarray, window_size: int
) -> np.ndarray:
    """Merge a document's overlapping or adjacent repeated windows into (start, stop) rows."""
    starts = np.arange(max(len(word_hashes) - window_size + 1, 0))
    starts = starts[
        np.isin(
            rolling_hashes(word_hashes, starts, window_size).view(np.int64),
            repeated_hashes,
        )
    ]
    is_new_interval = np.diff(starts, prepend=-window_size - 1) > window_size
    return np.column_stack(
        [starts[is_new_interval], starts[np.roll(is_new_interval, -1)] + window_size]
    )
