"""Sequence packing by best-fit decreasing (Ding et al., 2024).

Documents that fit in a context window are never split. Longer ones are split into full-window
chunks and a remainder. Chunks are hash-partitioned into shards of bounded size, which also mixes
the sources. Spark sorts each shard by descending length, and each chunk is assigned to the open
window with the least remaining capacity that can hold it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from starhouse.llm.token_ids import ID_BYTES, ID_DTYPE

WINDOW_TOKENS = 4096
# Each shard wastes about half a window, which is negligible at this size.
DOCUMENTS_PER_SHARD = 4000


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW_TOKENS,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` tokens.

    Returns one row per chunk: the document id, the chunk's ``start`` and ``length`` within the
    document, its ``ids``, the document's ``doc_tokens``, and the chunk's ``sequence_id`` and
    ``offset``. Chunks are contiguous within a sequence. Sequence ids are unique but not
    consecutive, and are independent of input partitioning.

    Chunks of equal length are ordered by id, start and content. Null or empty token ids produce no
    chunks. Rows with null or duplicate document ids are packed normally, and rows are not
    deduplicated. Extra columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window holds at least one token.")
    num_shards = max(math.ceil(docs.count() / documents_per_shard), 1)
    start = col("start")
    doc_tokens = col("doc_tokens")
    starts = when(
        doc_tokens > 0, sequence(lit(0).cast("long"), doc_tokens - 1, lit(window))
    )
    chunks = (
        docs.select(col(id_col).alias("id"), col(ids_col).alias("ids"))
        .withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("long"))
        .withColumn("start", explode(starts))
        .select(
            pmod(xxhash64("id", "start", "doc_tokens"), num_shards).alias("shard"),
            "id",
            "start",
            least(doc_tokens - start, lit(window)).alias("length"),
            substr("ids", start * ID_BYTES + 1, lit(window * ID_BYTES)).alias("ids"),
            "doc_tokens",
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    windows = OpenWindows(window)
                window_index, offset = windows.place(length)
                sequence_ids.append(window_index * num_shards + shard)
                offsets.append(offset)
            yield (
                batch.drop_columns("shard")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    schema = f"{chunks.drop('shard').schema.toNullable().toDDL()}, sequence_id long, offset long"
    return (
        chunks.repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "id", "start", "ids")
        .mapInArrow(pack_partition, schema)
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return each sequence's token ``ids`` and its chunk ``lengths`` for attention masking.

    A sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    num_tokens = col("used")
    pad_length = when(bit_count(num_tokens) == 1, 0).otherwise(window - num_tokens)
    token_ids = aggregate(col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids))
    padding = unhex(repeat(lit(np.array(pad_id, ID_DTYPE).tobytes().hex()), pad_length))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("used"))
        .select("sequence_id", concat(token_ids, padding).alias("ids"), "parts.length")
        .withColumnRenamed("length", "lengths")
    )


class OpenWindows:
    """The open windows of one shard, indexed by remaining capacity for logarithmic-time lookup.

    Leaf ``r`` of a segment tree stores ``r`` if some window has exactly that much capacity left,
    and each internal node stores the maximum of its children. The leftmost leaf with enough
    capacity is the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fit window, or a new one; return the window index and offset."""
        if self._tree[1] < length:
            window_index = self._opened
            remaining = self._capacity
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = self._tree[node]
            window_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(window_index)
            self._refresh(remaining - length)
        return window_index, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._with_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
