"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of name. Rows with a null or duplicate
``doc_id`` are processed normally, text is never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=... --conf spark.starhouse.pseudonyms.secret=... \\
        corpus_pipeline.py FOLDER_WITH_DOCUMENTS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starhouse.llm.exact_dedup import drop_exact_duplicates
from starhouse.llm.jaccard import drop_near_duplicates
from starhouse.llm.language import filter_identified_documents, train_language_model
from starhouse.llm.pseudonyms import pseudonymise
from starhouse.llm.queries import tokenise_and_pack, get_pseudonym_secret, read_table
from starhouse.session import build_session, new_scratch_path

# Packing runs last, after the upstream joins have grown each executor's heap to its maximum size.
WORD_CACHE_BYTES = 24 * 2**20


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_identified_documents(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Blank texts are kept."""
    return drop_near_duplicates(docs)


def pseudonymise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII, preserving all rows and text lengths so ``n_chars`` remains valid."""
    return pseudonymise(docs, get_pseudonym_secret(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs, checksum and sequence position. Null text counts as empty."""
    chunks = tokenise_and_pack(docs, cache_bytes=WORD_CACHE_BYTES)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("pii", pseudonymise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.folder).write.parquet(arguments.output)
