"""Track whether each LGA and year has enough data in all three domains to be loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, bool_or, call_function, col, lit
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.numbers import zero_if_null
from starhouse.functions.periods import MONTH_NAMES, month_number
from starhouse.operators.joins import union_by_name
from starhouse.operators.staging import clean_text
from starhouse.plans.merge import accumulate
from starhouse.sources.table import MicroBatch
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.batches import start

READINESS_TABLE = "marts.domain_readiness"


def track_readiness(
    warehouse: Warehouse, streams: Mapping[str, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Track data coverage per LGA and year across the three raw domain streams.

    The flags and the month bitmask are merged with OR, so arrival order and duplicates do not
    affect the result, and no state is needed beyond the target table.
    """
    combined_df = union_by_name(
        df.withColumn("domain", lit(name)) for name, df in streams.items()
    )
    month_bit = call_function("shiftleft", lit(1), month_number(col("month")))
    coverage_df = clean_text(combined_df.dropna(subset=["lga", "year"])).select(
        "lga",
        "year",
        (col("domain") == "education").alias("has_education"),
        (col("domain") == "health").alias("has_health"),
        zero_if_null(month_bit).alias("month_bits"),
    )
    table = warehouse.table(READINESS_TABLE).declare(
        coverage_df.schema, partition_by="year"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        keys = ["lga", "year"]
        coverage_aggs = [
            bool_or("has_education").alias("has_education"),
            bool_or("has_health").alias("has_health"),
            bit_or("month_bits").alias("month_bits"),
        ]
        accumulate(
            table,
            batch_df.groupBy(*keys).agg(*coverage_aggs),
            keys,
            coverage_aggs,
            batch,
        )

    return start(table, "track_readiness", coverage_df, write_batch, interval)


def read_readiness(warehouse: Warehouse) -> DataFrame:
    """Return readiness as of the latest batch. Ready means both annual returns and all 12 months."""
    month_count = bit_count("month_bits").cast("long")
    is_ready = (
        col("has_education") & col("has_health") & (month_count == len(MONTH_NAMES))
    )
    status_columns = {"revenue_months": month_count, "is_ready": is_ready}
    return (
        warehouse.read(READINESS_TABLE).withColumns(status_columns).drop("month_bits")
    )
