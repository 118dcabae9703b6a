"""Test data builders and plain-Python reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse import schemas
from starhouse.sources.table import Table


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts; ``schema`` may be a DDL string."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_tuples(df):
    """Collect rows as a list of tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df))


def make_school_return(
    lga="Harbour", name="Hill School", year=2024, pupils=400, teachers=20, **overrides
):
    """Build a school return landing record whose subtotals add up, unless overridden."""
    female_pupils = None if pupils is None else pupils // 2
    female_teachers = None if teachers is None else teachers // 2
    return {
        "lga": lga,
        "school_name": name,
        "school_type": "Primary",
        "ownership": "Public",
        "enrollment_total": pupils,
        "enrollment_male": None if pupils is None else pupils - female_pupils,
        "enrollment_female": female_pupils,
        "teachers_total": teachers,
        "teachers_male": None if teachers is None else teachers - female_teachers,
        "teachers_female": female_teachers,
        "classrooms": 10,
        "year": year,
        "source_file": "a.csv",
        **overrides,
    }


def make_correction(submission_id, seconds, **fields):
    """Build a corrected school return submitted ``seconds`` after 2025-05-01 00:00 UTC."""
    submitted_at = datetime(2025, 5, 1, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )
    return {
        "submission_id": submission_id,
        "submitted_at": submitted_at,
        **make_school_return(**fields),
    }


def make_facility_return(
    lga="Harbour", doctors=2, nurses=8, year=2024, name="Quay Clinic"
):
    return (lga, name, "PHC", "Public", doctors, nurses, 10, year)


def make_revenue_row(lga="Harbour", total=1000, month="January", year=2024):
    return (lga, month, 0, total, total, year)


def make_landing_df(spark, school_returns):
    return make_df(spark, school_returns, schemas.EDUCATION_LANDING)


def make_domain_dfs(spark, school_returns, facility_returns, revenue_rows):
    return {
        "education": make_landing_df(spark, school_returns),
        "health": make_df(spark, facility_returns, schemas.HEALTH),
        "revenue": make_df(spark, revenue_rows, schemas.REVENUE),
    }


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def find_connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(df):
    """Return the final physical plan (after AQE) of an already executed DataFrame."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_and_get_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return get_executed_plan(df)


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_parquet_rows(directory):
    """Count the rows in every Parquet file under ``directory``, including superseded files."""
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(monkeypatch, table_name, skip=0):
    """Make one write to the table fail after writing its data files but before committing them."""
    original_commit, remaining = Table._commit, [skip]

    def failing_commit(table, manifest, *args, **changes):
        path = table.path.removesuffix("/amendments")
        if path.endswith(table_name.replace(".", "/")) and changes.get("folders"):
            remaining[0] -= 1
            if remaining[0] == -1:
                raise Stop(table_name)
        return original_commit(table, manifest, *args, **changes)

    monkeypatch.setattr(Table, "_commit", failing_commit)
