"""Tests that streaming jobs match the batch jobs after failures, restarts and micro-batch replays."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starhouse import schemas
from starhouse.operators.staging import stage_education
from starhouse.plans import layers
from starhouse.plans.education import LANDING, STAGING
from starhouse.plans.returns import CURRENT_RETURNS, UNKEYED_CORRECTIONS
from starhouse.session import ROCKSDB_STATE_STORE_SETTINGS
from starhouse.sources.table import Table
from starhouse.streaming import batches, corrections, education, ingest, readiness
from tests.helpers import (
    Stop,
    make_arrow_table,
    collect_multiset,
    make_correction,
    make_facility_return,
    make_revenue_row,
    make_landing_df,
    make_school_return,
    fail_before_commit,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows):
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), path)


@pytest.fixture
def feed_of(spark, tmp_path):
    source_ids = itertools.count()
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"feed{next(source_ids)}", schema
    )


@pytest.fixture
def run_with_replay(monkeypatch):
    """Return a runner that fails a job right after it writes a batch, then restarts it to replay the batch."""

    def run(module, start_job):
        def start_failing_query(table, name, stream, write_batch, interval):
            def write_then_fail(batch_df, batch):
                write_batch(batch_df, batch)
                raise Stop(name)

            return batches.start(table, name, stream, write_then_fail, interval)

        with monkeypatch.context() as patch:
            patch.setattr(module, "start", start_failing_query)
            with pytest.raises(StreamingQueryException, match="Stop"):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_staging_deduplicates_across_batches_and_restarts(
    spark, warehouse, feed_of, run_with_replay
):
    source = feed_of(schemas.EDUCATION_LANDING)
    first_batch = [
        make_school_return(),
        make_school_return(),
        make_school_return(None, year=None),
    ]
    second_batch = [
        make_school_return(),
        make_school_return(None, year=None),
        make_school_return(" harbour"),
        make_school_return(year=1924),
    ]

    for rows in (first_batch, second_batch):
        source.send(*rows)
        run_with_replay(
            education, lambda: education.stage_returns(warehouse, source.stream)
        )

    assert collect_multiset(warehouse.read(STAGING)) == collect_multiset(
        stage_education(make_landing_df(spark, first_batch + second_batch))
    )


def test_streams_reprocess_input_after_rebuild_but_not_after_compaction(
    warehouse, tmp_path
):
    folder = tmp_path / "deliveries"
    folder.mkdir()

    def ingest_and_count():
        ingest.ingest_csv_stream(warehouse, str(folder)).awaitTermination()
        return warehouse.read(LANDING).count()

    def stage_and_count():
        education.stage_returns(
            warehouse, warehouse.table(LANDING).follow()
        ).awaitTermination()
        return warehouse.read(STAGING).count()

    (folder / "a.csv").write_text("lga\nHarbour\nHarbour\n")
    assert (ingest_and_count(), stage_and_count()) == (2, 1)

    layers.compact_landing(warehouse, "education")
    (folder / "b.csv").write_text("lga\nVale\n")
    assert ingest_and_count() == 2
    layers.rebuild_staging(warehouse, "education")
    assert stage_and_count() == 2

    warehouse.reset()
    assert ingest_and_count() == 3


def test_table_stream_reads_only_committed_rows(spark, warehouse, monkeypatch):
    table = warehouse.table(LANDING).declare(schemas.EDUCATION_LANDING)

    def stage_and_collect_lgas():
        education.stage_returns(warehouse, table.follow()).awaitTermination()
        return sorted(row.lga for row in warehouse.read(STAGING).collect())

    assert stage_and_collect_lgas() == []
    table.append(make_landing_df(spark, [make_school_return("Cove")]))
    fail_before_commit(monkeypatch, LANDING)
    with pytest.raises(Stop):
        table.append(make_landing_df(spark, [make_school_return("Never Landed")]))
    assert stage_and_collect_lgas() == ["Cove"]
    table.append(make_landing_df(spark, [make_school_return("Vale")]))
    assert stage_and_collect_lgas() == ["Cove", "Vale"]


def test_known_schools_use_rocksdb_state_and_skip_table_reads(
    spark, warehouse, feed_of, monkeypatch
):
    source = feed_of(schemas.EDUCATION_LANDING)
    source.send(make_school_return())
    education.extend_dim_school(warehouse, source.stream).awaitTermination()
    monkeypatch.setattr(
        Table, "read", lambda table: pytest.fail(f"{table.path} was read.")
    )

    source.send(make_school_return(year=2023))
    query = education.extend_dim_school(warehouse, source.stream)
    query.awaitTermination()

    assert query.lastProgress.numInputRows == 1
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(
        spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_SETTINGS
    )


def test_lga_metrics_count_each_return_once(warehouse, feed_of, run_with_replay):
    source = feed_of(schemas.EDUCATION_LANDING)
    null_key_row = make_school_return(None, year=None, pupils=None)
    second_batch = [
        make_school_return(),
        make_school_return("HARBOUR", pupils=100),
        {**null_key_row, "classrooms": 1},
    ]

    for rows in ([make_school_return(), null_key_row], second_batch):
        source.send(*rows)
        run_with_replay(
            education, lambda: education.track_lga_metrics(warehouse, source.stream)
        )

    assert collect_multiset(education.read_lga_metrics(warehouse)) == Counter(
        [("Harbour", 2024, 2, 500, 12.5, 50.0), (None, None, 2, 0, None, None)]
    )


def test_school_surrogate_keys_are_increasing_and_stable(
    warehouse, feed_of, run_with_replay
):
    source = feed_of(schemas.EDUCATION_LANDING)

    for names in (["M", None], [" M", None, "A"]):
        source.send(*(make_school_return(name=name) for name in names))
        run_with_replay(
            education, lambda: education.extend_dim_school(warehouse, source.stream)
        )

    dim_school_df = warehouse.read(schemas.DIM_SCHOOL.name).select(
        "school_key", "school_name"
    )
    assert collect_multiset(dim_school_df) == Counter([(1, "M"), (2, None), (3, "A")])


def test_older_submission_does_not_overwrite_newer_one(
    warehouse, feed_of, run_with_replay
):
    source = feed_of(schemas.CORRECTIONS)
    null_key_row = make_correction(3, 0, year=None)

    for rows in (
        [make_correction(1, 90 * SECONDS_PER_DAY, pupils=7), null_key_row],
        [make_correction(2, 0), null_key_row],
    ):
        source.send(*rows)
        run_with_replay(
            corrections, lambda: corrections.apply_corrections(warehouse, source.stream)
        )

    latest_df = warehouse.read(CURRENT_RETURNS).select(
        "submission_id", "enrollment_total"
    )
    assert collect_tuples(latest_df) == [(1, 7)]
    assert warehouse.read(UNKEYED_CORRECTIONS).count() == 1


def test_late_submissions_are_counted_once_by_event_date(
    warehouse, feed_of, run_with_replay
):
    source = feed_of(schemas.CORRECTIONS)
    first_batch = [
        make_correction(1, 0),
        make_correction(2, 90 * SECONDS_PER_DAY, lga=None, name=None, year=None),
    ]
    second_batch = [
        make_correction(1, 0),
        make_correction(3, SECONDS_PER_DAY - 1, year=2023),
        make_correction(4, 5, name="Other"),
    ]

    def start_job():
        return corrections.count_daily_corrections(warehouse, source.stream, 2024)

    for rows in (first_batch, second_batch):
        source.send(*rows)
        run_with_replay(corrections, start_job)

    assert collect_multiset(corrections.read_daily_corrections(warehouse)) == Counter(
        [(date(2025, 5, 1), "Harbour", 3, 2, 1), (date(2025, 7, 30), None, 1, 0, 0)]
    )


def test_year_is_ready_once_all_domains_and_months_arrive(
    warehouse, feed_of, run_with_replay
):
    sources = {
        "education": feed_of(schemas.EDUCATION_LANDING),
        "health": feed_of(schemas.HEALTH),
        "revenue": feed_of(schemas.REVENUE),
    }
    months = [
        date(2024, month_number, 1).strftime("%B") for month_number in range(1, 13)
    ]

    def refresh_readiness():
        streams = {domain: source.stream for domain, source in sources.items()}
        run_with_replay(
            readiness, lambda: readiness.track_readiness(warehouse, streams)
        )
        return collect_tuples(readiness.read_readiness(warehouse))

    sources["education"].send(make_school_return(), make_school_return(None))
    sources["revenue"].send(
        *(make_revenue_row(month=month) for month in [*months[1:], "Jan", None, "MAY"])
    )
    assert refresh_readiness() == [("Harbour", 2024, True, False, 11, False)]

    sources["health"].send(make_facility_return("harbour "))
    sources["revenue"].send(make_revenue_row(total=None, month=" january"))
    assert refresh_readiness() == [("Harbour", 2024, True, True, 12, True)]


def test_replay_as_stream_emits_all_rows_across_micro_batches(spark, warehouse):
    collected_batches = []
    stream = batches.replay_as_stream(spark.range(100), batches=4)
    table = warehouse.table("landing.numbers")
    query = batches.start(
        table,
        "test",
        stream,
        lambda batch_df, _: collected_batches.append(collect_tuples(batch_df)),
    )
    query.awaitTermination()
    assert len(collected_batches) == 4
    assert sorted(itertools.chain(*collected_batches)) == [(n,) for n in range(100)]
