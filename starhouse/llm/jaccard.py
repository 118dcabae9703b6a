"""A self-join on the Jaccard similarity of word n-grams, with Bayesian pruning of candidates.

1. Documents with identical words are deduplicated into one text with a copy count.
2. Texts that share a MinHash band (an LSH bucket) are grouped into blocks of bounded size.
   Two blocks that share a band form a tile, so each pair of texts belongs to at most one tile.
3. Each tile prunes its candidate pairs using only the signatures.
4. Texts are fetched only for the remaining pairs, and their exact similarity is computed.

Pairs are never materialized as rows: for each text, a tile emits a link count and one edge of a
spanning forest. A cluster of near-duplicates is spread over many tiles, so per-task memory and
output stay bounded, but the tile count grows quadratically with cluster size. In a very large
cluster, each text is therefore first compared with its block's centroid: the shingles found in
most of the block's texts. Texts close to the same centroid form a core. They are provably linked
to each other, so their links are counted by aggregation and need no tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from starhouse.llm.batches import Words, iter_chunks, flatten_bytes
from starhouse.llm.frames import salted_join_groups, filter_by_row_keys, row_key
from starhouse.llm.shingles import (
    SimilarityConfig,
    find_core,
    exact_jaccard,
    prune_candidate_pairs,
    minhash_signatures,
)
from starhouse.operators.components import with_component
from starhouse.operators.joins import (
    broadcast_if_small,
    skew_join,
    null_safe_join,
    spread,
)
from starhouse.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

TEXTS_PER_BLOCK = 512
# Up to this size, tiling a cluster is cheaper than the extra corpus scan needed to find cores.
LARGE_CLUSTER_BLOCKS = 64
# A text with more words than this counts as multiple texts when sizing blocks.
_WORDS_PER_PLACE = 1024
_LABEL_HASH_BITS = 40


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    texts_per_block: int = TEXTS_PER_BLOCK,
    large_crowd_blocks: int = LARGE_CLUSTER_BLOCKS,
) -> DataFrame:
    """Return each row's id, ``class_id`` and ``n_links``, the number of other rows similar to it.

    A class is a connected component of the similarity graph, identified by its smallest id. Words
    are split on ASCII whitespace and compared without normalisation. Every link is verified, so
    there are no false positives. ``texts_per_block`` and ``large_crowd_blocks`` only affect how
    the work is partitioned.

    A text shorter than one shingle is linked only to texts with identical words. Null and blank
    texts have no links, and long texts are not truncated. Rows with null or duplicate ids are
    processed normally, with null ids sorting last; duplicate rows are linked to each other. Extra
    columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_classes(
        docs, similarity, id_col, text_col, texts_per_block, large_crowd_blocks
    ).select(col("key.id").alias(id_col), col("first.id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id per ``find_near_duplicates`` class, with all columns."""
    classes = _assign_duplicate_classes(
        docs, similarity, id_col, text_col, TEXTS_PER_BLOCK, LARGE_CLUSTER_BLOCKS
    )
    return filter_by_row_keys(
        docs, classes.filter(col("key") == col("first")), id_col, text_col
    )


def _assign_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    texts_per_block: int,
    large_crowd_blocks: int,
) -> DataFrame:
    """Return each row's ``key``, the smallest key in its class (``first``) and ``n_links``."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, similarity))
    distinct = materialize(_deduplicate_by_content(signatures))
    verified = materialize(
        _find_links(distinct, texts, similarity, texts_per_block, large_crowd_blocks)
    )

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.select(col("key").alias("node"), "content", "size")
    n_links = coalesce("links", lit(0)) + col("size") - 1
    node_degrees = nodes.join(link_counts, "node", "left").withColumn(
        "n_links", n_links
    )
    classes = with_component(
        node_degrees.filter("n_links > 0"), verified.select("node", "root")
    )
    return salted_join_groups(
        signatures.select("key", "content"), classes, "content", "left"
    ).select(
        "key",
        coalesce("component", "key").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _find_links(
    distinct: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    texts_per_block: int,
    large_crowd_blocks: int,
) -> DataFrame:
    """Return each linked ``node`` per tile or core, with its ``links`` count and local ``root``."""

    def find_tile_links(blocks: DataFrame, tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            _survivors(distinct, blocks, tiles, similarity), texts, similarity
        )

    shared_buckets = materialize(_find_shared_buckets(distinct, similarity))
    blocks, max_blocks = _assign_blocks(
        _assign_clusters(shared_buckets), texts_per_block
    )
    if max_blocks <= large_crowd_blocks:
        return find_tile_links(blocks, _build_tiles(shared_buckets, blocks))

    large_clusters = distinct.join(
        blocks.filter(col("blocks") > large_crowd_blocks), "label"
    )
    cores = materialize(
        _find_cores(large_clusters.select("key", "label", "block"), texts, similarity)
    )
    clusters = _assign_clusters(shared_buckets).join(cores, "label", "left")
    blocks, _ = _assign_blocks(
        clusters.withColumn("home", coalesce("core", "home")), texts_per_block
    )
    tiles = _build_tiles_outside_cores(
        shared_buckets, blocks.join(cores, "label", "left")
    )
    return find_tile_links(blocks, tiles).unionByName(
        _link_core_members(distinct.join(cores, "label"))
    )


def _key_type(df: DataFrame) -> str:
    return df.schema["key"].dataType.simpleString()


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, word digest (``content``), ``n_words`` and ``signature``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in iter_chunks(batch["text"], 2**18)):
                words = Words.of(rows["text"])
                hashes = words.hashes()
                hashes_by_doc = np.split(hashes, words.bounds[1:-1])
                signatures = minhash_signatures(words, hashes, similarity)
                yield pa.record_batch(
                    {
                        "key": rows["key"],
                        "content": [
                            hashlib.sha256(row).digest()[:16] for row in hashes_by_doc
                        ],
                        "n_words": words.counts,
                        "signature": [row.tobytes() for row in signatures],
                    }
                )

    schema = f"key {_key_type(texts)}, content binary, n_words long, signature binary"
    # Blank texts must not match anything, so derive their content value from the row key.
    content = when(col("n_words") > 0, col("content"))
    return texts.mapInArrow(hash_batches, schema).withColumn(
        "content", content.otherwise(to_json("key").cast("binary"))
    )


def _deduplicate_by_content(signatures: DataFrame) -> DataFrame:
    """Return one row per content, with its smallest ``key``, copy count (``size``) and ``label``.

    Labels sort by text length. They are only used for block assignment, so collisions are harmless.
    """
    length = least(F.max("n_words"), lit(2 ** (63 - _LABEL_HASH_BITS) - 1))
    content_hash = pmod(xxhash64("content"), 2**_LABEL_HASH_BITS)
    label = shiftleft(length, _LABEL_HASH_BITS) + content_hash
    return (
        signatures.filter("n_words > 0")
        .groupBy("content")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("size"),
            first("signature").alias("signature"),
            label.alias("label"),
        )
    )


def _find_shared_buckets(
    distinct: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``label`` per shared LSH ``bucket``, with the bucket's ``size`` and min label."""
    band_size = similarity.band_size
    bands = [
        xxhash64(lit(offset), substring("signature", offset + 1, band_size))
        for offset in range(0, similarity.hashes - band_size + 1, band_size)
    ]
    entries = distinct.select("label", explode(array(*bands)).alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("label").alias("home")
    )
    return salted_join_groups(entries, buckets.filter("size > 1"), "bucket")


def _assign_clusters(shared_buckets: DataFrame) -> DataFrame:
    """Assign each ``label`` to a cluster, identified by ``home``.

    A text is assigned to the shortest text in its largest bucket. This groups near-duplicates, and
    also texts that only share a passage, since a short text containing that passage appears in
    most of their buckets.
    """
    cluster_id = F.min(struct(-col("size"), "home"))["home"]
    return shared_buckets.groupBy("label").agg(cluster_id.alias("home"))


def _assign_blocks(clusters: DataFrame, texts_per_block: int) -> tuple[DataFrame, int]:
    """Hash-partition each cluster into blocks.

    Returns each ``label`` with its ``block`` and its cluster's block count (``blocks``), along
    with the maximum block count across clusters.
    """
    text_weight = greatest(
        shiftright("label", _LABEL_HASH_BITS) / _WORDS_PER_PLACE, lit(1)
    )
    cluster_sizes = clusters.groupBy("home").agg(
        count("*").alias("size"),
        ceil(F.sum(text_weight) / texts_per_block).alias("blocks"),
    )
    block = xxhash64("home", pmod(xxhash64("label"), "blocks"))
    assignments = salted_join_groups(clusters, cluster_sizes, "home").select(
        "label", block.alias("block"), "blocks"
    )
    blocks, max_blocks = materialize_with_metric(assignments, F.max("blocks"))
    return blocks, max_blocks or 0


def _build_tiles(shared_buckets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return all (``left``, ``right``) block pairs that share a bucket, including self-pairs."""
    bucket_blocks = (
        shared_buckets.join(blocks, "label").select("bucket", "block").distinct()
    )
    tiles = null_safe_join(
        bucket_blocks.toDF("bucket", "left"),
        bucket_blocks.toDF("bucket", "right"),
        ["bucket"],
    )
    return tiles.filter("left <= right").select("left", "right").distinct()


def _find_cores(
    large_clusters: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``core`` of each ``label`` whose texts are all close to their block's centroid."""

    def find_block_core(block: pa.Table) -> pa.Table:
        core, is_close = find_core(block["text"].combine_chunks(), similarity)
        labels = block["label"].to_numpy()
        core_labels = np.setdiff1d(labels, labels[~is_close])
        return pa.table(
            {"label": core_labels, "core": np.full(len(core_labels), core, np.int64)}
        )

    return (
        _with_texts(large_clusters, texts)
        .groupBy("block")
        .applyInArrow(find_block_core, "label long, core long")
    )


def _build_tiles_outside_cores(
    shared_buckets: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Build tiles, pairing each core as one unit so that intra-core tiles are never generated."""
    unit = coalesce("core", "block")
    unit_blocks = materialize(blocks.select(unit.alias("unit"), "block").distinct())
    unit_pairs = _build_tiles(shared_buckets, blocks.withColumn("block", unit)).toDF(
        "one", "other"
    )
    left_expanded = null_safe_join(
        unit_pairs, unit_blocks.toDF("one", "left"), ["one"]
    ).filter("one <> other OR one = left")
    tiles = skew_join(
        materialize(left_expanded), unit_blocks.toDF("other", "right"), "other"
    )
    return tiles.select("left", "right")


def _link_core_members(members: DataFrame) -> DataFrame:
    """Link each text in a core to all copies of every other text in that core."""
    members = members.select(
        "core", col("key").alias("node"), col("size").alias("copies")
    )
    totals = members.groupBy("core").agg(
        count("*").alias("size"),
        F.sum("copies").alias("total"),
        F.min("node").alias("root"),
    )
    link_count = col("total") - col("copies")
    return salted_join_groups(members, totals, "core").select(
        "node", "root", link_count.alias("links")
    )


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``text`` column to ``df`` by joining on ``key``."""
    df = materialize(df)
    lookup_keys = broadcast_if_small(df.select("key").distinct())
    return df.join(
        texts.join(lookup_keys, "key", "left_semi").dropDuplicates(["key"]), "key"
    )


def _survivors(
    distinct: DataFrame,
    blocks: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the texts in each tile that still belong to a candidate pair after pruning.

    ``place`` is the text's index within the tile, and ``partners`` is a bitmap of the
    higher-indexed texts it is paired with.
    """
    members = (
        distinct.join(blocks, "label")
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("key", "size", "signature"))).alias(
                "members"
            )
        )
    )
    tile_members = null_safe_join(tiles, members.toDF("left", "lefts"), ["left"])
    tile_members = null_safe_join(
        tile_members, members.toDF("right", "rights"), ["right"]
    ).withColumn("rights", when(col("left") != col("right"), col("rights")))
    min_matches = similarity.least_matches()

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pruned = [
                _prune_tile(batch.slice(row, 1), min_matches)
                for row in range(len(batch))
            ]
            yield pa.concat_batches(pruned)

    base_schema = (
        f"left long, right long, place long, key {_key_type(distinct)}, size long"
    )
    return spread(tile_members, "left", "right").mapInArrow(
        prune_tiles, f"{base_schema}, partners binary"
    )


def _prune_tile(tile: pa.RecordBatch, min_matches: dict[int, int]) -> pa.RecordBatch:
    left_members = tile["lefts"].flatten()
    right_members = tile["rights"].flatten()
    members = pa.concat_arrays([left_members, right_members])
    if len(right_members):
        left, right = np.mgrid[
            : len(left_members), len(left_members) : len(members)
        ].reshape(2, -1)
    else:
        left, right = np.triu_indices(len(left_members), 1)
    signatures = flatten_bytes(members.field("signature"))[0].reshape(len(members), -1)
    pair_mask = np.zeros((len(members), len(members)), bool)
    pair_mask[prune_candidate_pairs(signatures, left, right, min_matches)] = True

    paired_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    partner_bitmaps = np.packbits(
        pair_mask[np.ix_(paired_indices, paired_indices)], axis=1
    )
    return pa.record_batch(
        {
            "left": pa.repeat(tile["left"][0], len(paired_indices)),
            "right": pa.repeat(tile["right"][0], len(paired_indices)),
            "place": np.arange(len(paired_indices)),
            "key": members.field("key").take(paired_indices),
            "size": members.field("size").take(paired_indices),
            "partners": pa.array(
                [row.tobytes() for row in partner_bitmaps], pa.binary()
            ),
        }
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Returns each linked ``node`` per tile, with its ``links`` count and the ``root`` of its
    connected component within that tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        (rows,) = tile.sort_by("place").combine_chunks().to_batches()
        partner_bitmaps = flatten_bytes(rows["partners"])[0].reshape(len(rows), -1)
        left, right = np.nonzero(np.unpackbits(partner_bitmaps, axis=1))
        is_match = (
            exact_jaccard(rows["text"], left, right, similarity.words)
            >= similarity.threshold
        )
        src = np.append(left[is_match], right[is_match])
        dst = np.append(right[is_match], left[is_match])
        link_counts = np.bincount(src, rows["size"].to_numpy()[dst], len(rows)).astype(
            np.int64
        )
        roots = _find_component_roots(rows["key"], src, dst)
        return pa.table(
            {"node": rows["key"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    key_type = _key_type(candidates)
    return (
        _with_texts(candidates, texts)
        .repartition(get_shuffle_partitions(texts.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(verify_tile, f"node {key_type}, root {key_type}, links long")
    )


def _find_component_roots(
    keys: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> pa.StructArray:
    """Return the smallest key in each key's component. Edges must be given in both directions."""
    order = pc.sort_indices(
        keys, [(field.name, "ascending") for field in keys.type]
    ).to_numpy()
    min_rank = np.argsort(order)
    while (min_rank[src] != min_rank[dst]).any():
        np.minimum.at(min_rank, src, min_rank[dst])
        min_rank = min_rank[order[min_rank]]
    return keys.take(order[min_rank])
