"""Streaming ingestion of CSV files from a watched directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starhouse.operators.csv_records import parse_records
from starhouse.plans.ingest import declare_landing, land_records
from starhouse.schemas import RECORD_SCHEMAS
from starhouse.sources.csv_files import hidden_files, number_lines, scan_text
from starhouse.sources.table import MicroBatch
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming.batches import start

log = logging.getLogger(__name__)


def ingest_csv_stream(
    warehouse: Warehouse,
    input_dir: str,
    domain: str = "education",
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each CSV file that appears in ``input_dir`` into the landing table exactly once.

    Deliveries must appear atomically, for example by being moved in. A micro-batch reads all
    available files, so the parts of a delivery are ingested together. A ``_`` or ``.`` prefix marks
    a file as still being written: it is logged, and ingested once it is renamed. Each domain has
    one watched directory, which may contain subdirectories.
    """
    # The default maxFileAge skips files a week older than the newest, which can drop late deliveries.
    reader = warehouse.spark.readStream.option("maxFileAge", "36500d")

    def log_pending_files() -> None:
        for file_name in hidden_files(warehouse.spark, input_dir):
            log.warning(
                "%s in %s is not landed until it is renamed.", file_name, input_dir
            )

    def ingest_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        records = parse_records(number_lines(batch_df), RECORD_SCHEMAS[domain])
        land_records(warehouse, records, domain, batch)
        log_pending_files()

    log_pending_files()
    table = declare_landing(warehouse, domain)
    return start(
        table, f"watch_{domain}", scan_text(reader, input_dir), ingest_batch, interval
    )
