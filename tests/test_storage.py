"""Tests for table storage, the warehouse and JDBC tables."""

from __future__ import annotations

import uuid
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from starhouse import Warehouse
from starhouse.operators.staging import with_source_file
from starhouse.schemas import HEALTH
from starhouse.sources.database import Database, DatabaseNotConfiguredError
from starhouse.sources.files import Folder
from starhouse.sources.table import MicroBatch, TableNotFoundError
from tests.helpers import (
    Stop,
    collect_multiset,
    run_and_get_plan,
    make_df,
    fail_before_commit,
    collect_tuples,
)

SCHEMA = "year long, name string"
NAME = "dwh.things"


@pytest.fixture
def table(warehouse):
    return warehouse.table(NAME)


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_append_creates_table_then_resolves_columns_by_name(spark, table):
    assert table.append(make_df(spark, [(1, "a"), (1, "a")], SCHEMA)) == 2
    table.append(make_df(spark, [("b", 2)], "name string, year int"))
    table.append(make_df(spark, [("c",)], "name string"))

    assert collect_multiset(table.read()) == Counter(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    with pytest.raises(ValueError, match="no column named extra"):
        table.append(make_df(spark, [(1,)], "extra long"))


def test_replace_accepts_query_over_same_table(spark, table):
    table.replace(make_df(spark, [(1, "a"), (2, "a")], SCHEMA))
    snapshot_df = table.read()

    table.replace(snapshot_df.groupBy("name").count())

    assert collect_tuples(table.read()) == [("a", 2)]
    assert snapshot_df.count() == 2


def test_truncate_preserves_schema_and_drop_removes_table(spark, table):
    table.declare(StructType.fromDDL(SCHEMA)).append(make_df(spark, [(1, "a")], SCHEMA))

    table.truncate()
    assert table.read().dtypes == [("year", "bigint"), ("name", "string")]
    assert table.read().count() == 0

    table.drop()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_failed_and_uncommitted_writes_preserve_existing_rows(
    spark, table, monkeypatch
):
    table.replace(make_df(spark, [(1, "old")], SCHEMA))

    with pytest.raises(PySparkException):
        table.append(spark.range(9).select((1 / (col("id") - 5)).alias("year")))
    fail_before_commit(monkeypatch, NAME)
    with pytest.raises(Stop):
        table.replace(make_df(spark, [(2, "new")], SCHEMA))

    assert collect_tuples(table.read()) == [(1, "old")]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    table.replace(
        make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], SCHEMA), "year"
    )
    first_year_files = {path for path in table.read().inputFiles() if "year=1" in path}

    table.replace_partitions(
        make_df(spark, [(2, "B"), (4, "E")], SCHEMA), also_empty=[3]
    )

    assert collect_multiset(table.read()) == Counter(
        [(1, "a"), (2, "B"), (4, "E"), (None, "d")]
    )
    assert first_year_files and first_year_files <= set(table.read().inputFiles())
    assert "PartitionFilters: [isnotnull(year" in run_and_get_plan(
        table.read().filter("year = 2")
    )


def test_append_is_idempotent_per_micro_batch(spark, table):
    df = make_df(spark, [(1, "a")], SCHEMA)
    batches = [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("two", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
    ]
    assert [table.append(df, batch) for batch in batches] == [1, 0, 1, 0, 1]
    assert table.read().count() == 3


def test_second_writer_cannot_overwrite_existing_manifest(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first é"


def test_amend_upserts_and_deletes_keys_on_read_until_compaction(spark, table):
    table.replace(
        make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")], SCHEMA)
    )

    table.amend(make_df(spark, [(1, "A"), (3, "x"), (None, "D")], SCHEMA), ["year"])
    table.amend(
        make_df(spark, [(3, "y")] * 2, SCHEMA),
        ["year"],
        make_df(spark, [(2,), (3,)], SCHEMA),
    )

    expected = Counter([(1, "A"), (3, "y"), (3, "y"), (None, "D"), (4, "e")])
    assert collect_multiset(table.read()) == expected and table.unused_folders() == []
    table.append(make_df(spark, [(2, "new")], SCHEMA))
    assert collect_multiset(table.read()) == expected + Counter([(2, "new")])
    assert len(table.unused_folders()) == 3
    table.amend(make_df(spark, [(9, "A")], SCHEMA), ["name"])
    table.truncate()
    assert table.read().isEmpty()


def test_failed_audit_prevents_commit(spark, table):
    def fail_audit(df):
        raise Stop(df.count())

    table.replace(make_df(spark, [(1, "old")], SCHEMA))
    for write in (table.append, table.replace, partial(table.amend, keys=["year"])):
        with pytest.raises(Stop, match="2"):
            write(make_df(spark, [(1, "new"), (2, "new")], SCHEMA), audit=fail_audit)
    assert collect_tuples(table.read()) == [(1, "old")]


def test_reset_drops_tables_without_deleting_files(spark, warehouse, table, tmp_path):
    table.replace(make_df(spark, [(1, "a")], SCHEMA))
    warehouse.table("landing.things").replace(table.read())
    (tmp_path / "warehouse" / "dwh" / "notes").write_text("someone else's file")
    files_before = list_files(tmp_path)

    warehouse.reset(["dwh"])

    assert warehouse.table_names() == ["landing.things"]
    assert files_before <= list_files(tmp_path)
    assert ["/dwh/things/" in folder for folder in warehouse.unused_folders()] == [True]


@pytest.mark.parametrize(
    "name", ["things", "attic.things", "dwh.../landing", "dwh.a b"]
)
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_sql_reads_latest_table_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "o'dd [place] é"))
    table = warehouse.table(NAME).declare(StructType.fromDDL(SCHEMA), "year")
    query = "SELECT * FROM dwh_things WHERE name <> :unwanted"

    def run_query():
        return warehouse.sql(query, {"unwanted": "c"})

    assert (run_query().dtypes, run_query().count()) == (table.read().dtypes, 0)

    table.append(make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], SCHEMA))
    table.replace_partitions(make_df(spark, [(2, "B")], SCHEMA))
    assert collect_multiset(run_query()) == Counter([(1, "a"), (2, "B"), (None, "d")])
    assert run_query().dtypes == table.read().dtypes

    table.drop()
    with pytest.raises(AnalysisException):
        run_query()


def test_sql_uses_single_scan_after_many_appends(spark, warehouse, table):
    for _ in range(100):
        table.append(spark.range(1, numPartitions=1))
    count_df = warehouse.sql("SELECT count(*) FROM dwh_things")
    assert run_and_get_plan(count_df).count("FileScan") == 1 and collect_tuples(
        count_df
    ) == [(100,)]


def test_views_are_isolated_between_warehouses(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    result_dfs = []
    for row_count, prefix in enumerate(["north_", "south_"], 1):
        warehouse = Warehouse(spark, str(tmp_path / prefix))
        warehouse.table(NAME).replace(spark.range(row_count))
        warehouse.publish(prefix)
        result_dfs.append(
            warehouse.sql("SELECT count(*), current_timezone() FROM dwh_things")
        )

    assert list(map(collect_tuples, result_dfs)) == [
        [(1, "Asia/Tokyo")],
        [(2, "Asia/Tokyo")],
    ]
    assert [
        spark.table(f"{prefix}dwh_things").count() for prefix in ("north_", "south_")
    ] == [1, 2]
    assert not spark.catalog.tableExists("dwh_things")
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]


def test_with_source_file_adds_decoded_file_name(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text("1\n")
    assert collect_tuples(with_source_file(spark.read.csv(str(tmp_path)))) == [
        ("1", "a b+c.csv")
    ]


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


def test_database_loads_from_session_config_and_hides_password(spark, configure):
    with pytest.raises(DatabaseNotConfiguredError):
        Database.from_settings(spark)

    # The URL and password are dummy test values.
    configure(
        {
            "spark.starhouse.jdbc.url": "jdbc:x:y",
            "spark.starhouse.jdbc.password": "sesame",
        }
    )
    database = Database.from_settings(spark, or_in_memory=True)

    assert database == Database("jdbc:x:y", {"password": "sesame"})
    assert "sesame" not in repr(database)


def test_jdbc_replace_round_trips_rows(spark, database):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (2**62, ""),
        (-1, " Ñ\N{SCHOOL}\t" * 20_000),
    ]
    database.replace(make_df(spark, [(9, "earlier")], SCHEMA), "things")
    database.replace(make_df(spark, rows, SCHEMA), "things")
    assert collect_multiset(database.read(spark, "things")) == Counter(rows)


def test_jdbc_read_deduplicates_rows_from_task_retries(spark, database):
    rows = [(1, "a"), (1, "a"), (2, "b")]
    database.replace(make_df(spark, rows, SCHEMA), "things")
    stored_df = spark.read.jdbc(database.url, "things")
    database.append(make_df(spark, stored_df.collect(), stored_df.schema), "things")
    assert collect_multiset(database.read(spark, "things")) == Counter(rows)


def test_jdbc_read_supports_range_partitioning(spark, database):
    rows = [(year, "a") for year in (None, *range(30))]
    database.append(make_df(spark, rows, SCHEMA), "things")
    result_df = database.read(spark, "things", split_by="year")
    assert collect_multiset(result_df) == Counter(rows)
    assert result_df.select(spark_partition_id()).distinct().count() == 3
