"""Streaming jobs for resubmitted returns, which can arrive late, out of order or duplicated.

No watermark is set, because a submission must be processed however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trunc, when
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.periods import to_utc_date
from starhouse.operators.staging import clean_text
from starhouse.plans.merge import accumulate
from starhouse.plans.returns import declare_current_returns, merge_corrections
from starhouse.session import materialize
from starhouse.sources.table import MicroBatch
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.batches import deduplicate_stream, start

DAILY_CORRECTIONS_TABLE = "marts.daily_corrections"

_DAY_KEYS = ("month", "submitted_on", "lga")


def apply_corrections(
    warehouse: Warehouse, corrections_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the current returns table. The merge is idempotent."""
    table = declare_current_returns(warehouse)

    def upsert_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        merge_corrections(warehouse, materialize(batch_df))

    return start(table, "apply_corrections", corrections_df, upsert_batch, interval)


def count_daily_corrections(
    warehouse: Warehouse,
    corrections_df: DataFrame,
    reporting_year: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of submissions and schools per LGA and UTC submission date.

    Structured Streaming does not support distinct aggregations, so the values to count are
    unpivoted into rows and deduplicated. Each batch's row counts are added to the stored totals.
    """
    submission_id = col("submission_id").cast("string")
    metrics: dict[str, Column] = {
        "submissions": submission_id,
        "schools": col("school_name"),
        "past_year_submissions": when(col("year") < reporting_year, submission_id),
    }
    table = warehouse.table(DAILY_CORRECTIONS_TABLE)

    def count_by_day(items_df: DataFrame) -> DataFrame:
        count_aggs = (count_if(col("kind") == name).alias(name) for name in metrics)
        with_month_df = items_df.withColumn("month", trunc("submitted_on", "month"))
        return with_month_df.groupBy(*_DAY_KEYS).agg(*count_aggs)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sum_aggs = [F.sum(name).alias(name) for name in metrics]
        accumulate(table, count_by_day(batch_df), _DAY_KEYS, sum_aggs, batch)

    new_items_df = deduplicate_stream(
        clean_text(corrections_df)
        .withColumns({"submitted_on": to_utc_date("submitted_at"), **metrics})
        .unpivot(["submitted_on", "lga"], list(metrics), "kind", "item")
        .dropna(subset="item")
    )
    table.declare(count_by_day(new_items_df).schema, partition_by="month")
    return start(table, "count_daily_corrections", new_items_df, write_batch, interval)


def read_daily_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the daily correction counts as of the latest micro-batch."""
    return warehouse.read(DAILY_CORRECTIONS_TABLE).drop("month")
