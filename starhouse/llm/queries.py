"""Predefined corpus jobs that process full tables from a directory of ``<name>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Jobs summarise
large outputs as counts and digests so that runs can be compared; call the operators directly for
the full outputs. The ``*_SQL`` constants are equivalent DuckDB queries for some of the jobs.
"""

from __future__ import annotations

import hashlib
import itertools
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starhouse.llm import chat, language, packing, quality, search
from starhouse.llm.byte_bpe import ByteBpe
from starhouse.llm.exact_dedup import find_exact_duplicates
from starhouse.llm.jaccard import find_near_duplicates
from starhouse.llm.pseudonyms import pseudonymise_text
from starhouse.llm.substrings import remove_repeated_passages
from starhouse.llm.token_ids import CACHE_BYTES, ID_BYTES, resolve_tokenizer_path
from starhouse.llm.tokenising import encode_document

SECRET_CONFIG_KEY = "spark.starhouse.pseudonyms.secret"
DEMO_SECRET = "for trials only"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set, used only for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymisation secret, or warn and use the public demo secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"Set {SECRET_CONFIG_KEY}, or anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return secret or DEMO_SECRET


def compute_chat_digests(
    turns: DataFrame, segment_chars: int = chat.SEGMENT_CHARS
) -> DataFrame:
    """Format conversations, then hash the turns and loss-masked text parsed from the output."""
    text, parsed_turns = col("text"), col("turns")
    lines = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    segments = (
        chat.format_chats(turns, segment_chars=segment_chars)
        .withColumn("turns", chat.parse_turns(text, role_before=col("role_before")))
        .withColumn("masked", chat.extract_masked_text(text, col("loss_spans")))
        .select(
            "conv_id",
            "segment",
            "is_whole",
            "masked",
            array_join(lines, "").alias("lines"),
            size(parsed_turns).cast("long").alias("n_turns"),
            length("masked").cast("long").alias("loss_chars"),
            length(text).cast("long").alias("formatted_chars"),
        )
    )
    unsplit_digests = segments.where("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(unsplit_digests.schema)

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each long conversation's segments in order, as partial digests cannot be merged."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in itertools.groupby(rows, lambda row: row["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            for row in conv_rows:
                turns_hash.update(row["lines"].encode())
                loss_hash.update(row["masked"].encode())
                totals = {name: total + row[name] for name, total in totals.items()}
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **digests}], schema
            )

    return unsplit_digests.unionByName(
        segments.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(hash_segments, unsplit_digests.schema)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every 50th embedding, quantised in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise(col("embedding"), 256).alias("vector")
    )
    return search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts match ignoring whitespace, and flag the one to keep per group."""
    return find_exact_duplicates(read_table(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    tokenizer = ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    token_ids = col("ids")
    encoded = read_table(spark, data_dir).select(
        "doc_id", tokenizer.encode(col("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (length(token_ids) / ID_BYTES).cast("long").alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise PII in each document and report the number and kinds of values replaced."""
    result = pseudonymise_text(col("text"), get_pseudonym_secret(spark))
    return (
        read_table(spark, data_dir)
        .select("doc_id", inline(array(result)))
        .select(
            "doc_id",
            "text",
            size("kinds").cast("long").alias("n_replaced"),
            array_join(array_sort(array_distinct("kinds")), ",").alias("kinds"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard 0.8 over five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a text digest."""
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), irregular_whitespace, " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def tokenise_and_pack(
    docs: DataFrame, tokenizer_dir: str | None = None, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Tokenise documents with the word vocabulary and pack them into 4,096-token sequences."""
    path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    token_ids = encode_document(col("text"), path, END_OF_DOCUMENT, cache_bytes)
    return packing.pack_documents(docs.select("doc_id", token_ids.alias("ids")))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    packed_chunks = tokenise_and_pack(read_table(spark, data_dir), tokenizer_dir)
    return packed_chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    model = language.train_language_model(docs.where(~is_held_out()))
    prediction = language.predict_language(col("text"), model)
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from text and ``n_chars`` with a model fitted on the training split."""
    docs = read_table(spark, data_dir)
    metadata = [quality.log2_bucket(col("n_chars"))]
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    model = quality.train_quality_model(docs, labels, metadata)
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality.quality_score(col("text"), model, metadata).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.5).cast("int"))
