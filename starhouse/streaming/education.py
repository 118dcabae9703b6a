"""Streaming jobs for the education pipeline: staging, school keys and dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from starhouse.analytics.dashboard import (
    combined_total_aggs,
    compute_school_metrics,
    school_total_aggs,
)
from starhouse.operators.dimensions import school_members
from starhouse.operators.staging import clean_text, with_indicators
from starhouse.plans.education import STAGING
from starhouse.plans.layers import extend_dimension
from starhouse.plans.merge import accumulate
from starhouse.schemas import DIM_SCHOOL, SCHOOL_TEXT_COLUMNS
from starhouse.session import materialize_with_metric
from starhouse.sources.table import MicroBatch
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.batches import deduplicate_stream, start

LGA_TOTALS_TABLE = "marts.lga_totals"


def stage_returns(
    warehouse: Warehouse, landing_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append landed rows to staging, skipping those this stream has already seen.

    The stream cannot tell which rows a batch rebuild has staged, so it truncates the table after a
    rebuild. ``landing_df`` must therefore include the full history.
    """
    staged_df = _stage_stream(landing_df)
    table = warehouse.table(STAGING).declare(staged_df.schema)
    if not table.listing().last_batches:
        table.truncate()

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.listing().holds(batch):
            # The batch is already committed, but must be evaluated to update deduplication state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch)

    return start(table, "stage_returns", staged_df, write_batch, interval)


def extend_dim_school(
    warehouse: Warehouse, landing_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Assign the next surrogate key to each new school. Replaying a batch adds no rows.

    Seen schools are kept in streaming state, so a batch with no unseen schools reads no table.
    """
    table = warehouse.declare(DIM_SCHOOL)

    def add_schools(batch_df: DataFrame, _: MicroBatch) -> None:
        schools_df, school_count = materialize_with_metric(batch_df, count("*"))
        if school_count:
            extend_dimension(warehouse, DIM_SCHOOL, school_members(schools_df))

    new_schools_df = deduplicate_stream(
        clean_text(landing_df.select(*SCHOOL_TEXT_COLUMNS))
    )
    return start(table, "first_seen_schools", new_schools_df, add_schools, interval)


def track_lga_metrics(
    warehouse: Warehouse, landing_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add each new return to the running totals for its LGA and year."""
    table = warehouse.table(LGA_TOTALS_TABLE)

    def aggregate_totals(returns_df: DataFrame) -> DataFrame:
        return returns_df.groupBy("lga", "year").agg(*school_total_aggs(returns_df))

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        accumulate(
            table,
            aggregate_totals(batch_df),
            ["lga", "year"],
            combined_total_aggs(),
            batch,
        )

    staged_df = _stage_stream(landing_df)
    table.declare(aggregate_totals(staged_df).schema, partition_by="year")
    return start(table, "track_lga_metrics", staged_df, write_batch, interval)


def read_lga_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the dashboard metrics per LGA and year as of the latest micro-batch."""
    return compute_school_metrics(warehouse.read(LGA_TOTALS_TABLE), "lga", "year")


def _stage_stream(landing_df: DataFrame) -> DataFrame:
    return with_indicators(clean_text(deduplicate_stream(landing_df)))
