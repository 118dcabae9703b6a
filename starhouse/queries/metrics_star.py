"""Jobs that build, extend and report on the three-domain star schemas.

Reports read a stored star schema if the given warehouse has one, and the landing data otherwise.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starhouse.analytics import reports
from starhouse.functions.periods import Period
from starhouse.operators import dimensions, facts
from starhouse.operators.staging import range_partition, stage_domains, with_period
from starhouse.plans import domain_facts, layers, metrics
from starhouse.plans import reports as published
from starhouse.plans.refresh import refresh_from_files
from starhouse.queries import _sql as sql
from starhouse.queries._inputs import (
    PERIOD,
    YEAR,
    read_cleaned,
    restore_delivered_files,
    for_each_domain,
    read_period_domains,
)
from starhouse.queries.staging import (
    STAGE_EDUCATION_SQL,
    STAGE_HEALTH_SQL,
    STAGE_REVENUE_SQL,
)
from starhouse.schemas import (
    CONFORMED_DIM_LGA,
    DIM_MONTH,
    DOMAIN_ITEM_COLUMNS,
    FACT_LGA_MONTH,
    FACT_METRICS,
    FACTS,
    METRICS,
)
from starhouse.session import run_concurrently
from starhouse.sources.extracts import read_domains, read_extract
from starhouse.sources.warehouse import Warehouse

_STAR_COLUMNS = ("lga_key", "date_key", "lga_name", "year_month", *METRICS)
_STAGED_SQL = {
    "education": STAGE_EDUCATION_SQL,
    "health": STAGE_HEALTH_SQL,
    "revenue": STAGE_REVENUE_SQL,
}

WITH_PERIOD_STAR = f"""
WITH education AS (FROM education_raw WHERE year = {YEAR} AND length(lga) <= 50),
health AS (FROM health_raw WHERE year = {YEAR} AND length(lga) <= 50),
year_revenue AS (FROM revenue_raw WHERE year = {YEAR} AND length(lga) <= 50),
revenue AS (FROM year_revenue WHERE month = '{PERIOD.month_name}'),
dim_lga AS (
    SELECT row_number() OVER (ORDER BY lga) AS lga_key, lga AS lga_name
    FROM (SELECT lga FROM education UNION SELECT lga FROM health UNION SELECT lga FROM revenue)),
star AS (
    SELECT lga_key, {PERIOD.key}::BIGINT AS date_key, lga_name, '{PERIOD.label}' AS year_month,
        enrollment_total, teachers_total, doctors, nurses, total_revenue
    FROM education JOIN health USING (lga) JOIN revenue USING (lga)
    JOIN dim_lga ON lga = lga_name)"""


def build_metrics_star(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the period's row-grain star schema and return the fact joined to its dimensions."""
    star_df = layers.read_star(_period_warehouse(spark, data_dir, period), FACT_METRICS)
    return star_df.select("fact_id", *_STAR_COLUMNS)


# Fact IDs are arbitrary, so this query omits them.
METRICS_STAR_WITHOUT_IDS_SQL = f"{WITH_PERIOD_STAR} FROM star"


def fact_metrics(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the period's row-grain fact table with its keys, without writing a warehouse."""
    sources = facts.number_sources(read_period_domains(spark, data_dir, period))
    return facts.build_fact_metrics(
        sources, conformed_dim_lga(spark, data_dir, period), period
    )


def append_metrics_period(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Append the next month twice to simulate a retried load, and return a fact table summary."""
    warehouse = _period_warehouse(spark, data_dir, period)
    for _ in range(2):
        metrics.append_period(
            warehouse, read_domains(spark, data_dir), period.following
        )
    summary_df = (
        warehouse.read(FACT_METRICS.name)
        .groupBy("date_key", "lga_key")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("enrollment_total").alias("total_students"),
        )
    )
    joined_df = facts.star_join(
        summary_df, layers.read_dimensions(warehouse, FACT_METRICS)
    )
    return joined_df.select(
        "year_month", "lga_name", "lga_key", "fact_rows", "total_students"
    )


WITH_BOTH_PERIODS = f"""
{WITH_PERIOD_STAR},
next_revenue AS (FROM year_revenue WHERE month = '{PERIOD.following.month_name}'),
both_periods AS (
    SELECT year_month, lga_name, {", ".join(METRICS)} FROM star
    UNION ALL
    SELECT '{PERIOD.following.label}', lga, {", ".join(METRICS)}
    FROM education JOIN health USING (lga) JOIN next_revenue USING (lga))"""

APPEND_METRICS_PERIOD_SQL = f"""
{WITH_BOTH_PERIODS}
SELECT year_month, lga_name, lga_key, count(*) AS fact_rows,
    sum(enrollment_total)::BIGINT AS total_students
FROM both_periods JOIN dim_lga USING (lga_name)
GROUP BY ALL"""


def build_integrated_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers for all domains and return the LGA-month fact joined to its dimensions."""
    star_df = layers.read_star(_integrated_warehouse(spark, data_dir), FACT_LGA_MONTH)
    return star_df.select(*_STAR_COLUMNS)


def _integrated_sql(education: str, health: str, revenue: str) -> str:
    return f"""
WITH education AS (
    SELECT lga, year, sum(enrollment_total)::BIGINT AS enrollment_total,
        sum(teachers_total)::BIGINT AS teachers_total
    FROM ({education})
    WHERE length(lga) BETWEEN 1 AND 50 AND year IS NOT NULL GROUP BY ALL),
health AS (
    SELECT lga, year, sum(doctors)::BIGINT AS doctors, sum(nurses)::BIGINT AS nurses
    FROM ({health})
    WHERE length(lga) BETWEEN 1 AND 50 AND year IS NOT NULL GROUP BY ALL),
revenue AS (
    SELECT lga, year, year_month, sum(total_revenue)::BIGINT AS total_revenue
    FROM ({revenue})
    WHERE length(lga) BETWEEN 1 AND 50 AND year_month IS NOT NULL GROUP BY ALL),
dim_lga AS (
    SELECT row_number() OVER (ORDER BY lga) AS lga_key, lga
    FROM (SELECT lga FROM education UNION SELECT lga FROM health UNION SELECT lga FROM revenue))
SELECT lga_key, replace(year_month, '-', '')::BIGINT AS date_key, lga AS lga_name, year_month,
    enrollment_total, teachers_total, doctors, nurses, total_revenue
FROM revenue JOIN education USING (lga, year) JOIN health USING (lga, year)
JOIN dim_lga USING (lga)"""


BUILD_INTEGRATED_WAREHOUSE_SQL = _integrated_sql(**_STAGED_SQL)


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the integrated warehouse, then refresh it from each domain's delivered files.

    Returns the fact joined to its dimensions, with each row's ``outcome``: added, changed or same.
    """
    tasks = {
        "warehouse": lambda: _integrated_warehouse(spark, data_dir),
        "folders": lambda: for_each_domain(
            spark, partial(restore_delivered_files, spark, data_dir)
        ),
    }
    warehouse, delivery_dirs = run_concurrently(spark, tasks).values()
    join_keys = list(FACT_LGA_MONTH.primary_key)
    measures = struct(*METRICS)
    previous_df = warehouse.read(FACT_LGA_MONTH.name).select(
        *join_keys, measures.alias("before")
    )

    refresh_from_files(warehouse, delivery_dirs)

    old_measures = col("before")
    outcome = (
        when(old_measures.isNull(), "added")
        .when(old_measures == measures, "same")
        .otherwise("changed")
    )
    star_df = layers.read_star(warehouse, FACT_LGA_MONTH)
    return star_df.join(previous_df, join_keys, "left").select(
        *_STAR_COLUMNS, outcome.alias("outcome")
    )


def _refiled_sql(domain: str) -> str:
    item_col = DOMAIN_ITEM_COLUMNS[domain]
    raw_table = f"{domain}_raw"
    accepted_sql = sql.accepted_records(domain)
    combined_sql = _STAGED_SQL[domain].replace(
        raw_table, f"(FROM {raw_table} UNION ALL BY NAME ({accepted_sql}))"
    )
    return f"""
WITH filed AS (FROM ({_STAGED_SQL[domain].replace(raw_table, f"({accepted_sql})")}) WHERE {item_col} <> '')
FROM filed QUALIFY source_file = max(source_file) OVER (PARTITION BY lga, year, {item_col})
UNION ALL BY NAME
FROM ({combined_sql}) ANTI JOIN filed USING (lga, year, {item_col})"""


# An LGA's surrogate key depends on which load first inserted it, so this query omits lga_key.
REFRESHED_STAR_WITHOUT_AREA_KEYS_SQL = f"""
SELECT now.* EXCLUDE (lga_key),
    CASE WHEN before.lga_key IS NULL THEN 'added'
         WHEN {" OR ".join(f"now.{c} IS DISTINCT FROM before.{c}" for c in METRICS)} THEN 'changed'
         ELSE 'same' END AS outcome
FROM ({_integrated_sql(*map(_refiled_sql, _STAGED_SQL))}) now
LEFT JOIN ({BUILD_INTEGRATED_WAREHOUSE_SQL}) before USING (lga_name, year_month)"""


def load_domain_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one fact table per domain, keyed to the LGA register, and reconcile all staged rows.

    Returns the row count and control total of the stored data by domain, LGA, year and outcome.
    """
    warehouse = Warehouse.scratch(spark)
    register_df = read_extract(spark, data_dir, "lga_register")
    raw_dfs = {
        domain: range_partition(df)
        for domain, df in read_domains(spark, data_dir).items()
    }
    domain_facts.load_domain_facts(warehouse, stage_domains(raw_dfs), register_df)
    return domain_facts.read_totals(warehouse)


LOAD_DOMAIN_FACTS_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN lga IS NULL OR year IS NULL OR item IS NULL THEN 'not_null'
                   WHEN length(lga) > 50 THEN 'length'
                   WHEN lga_key IS NULL THEN 'reference' ELSE 'loaded' END AS outcome
    FROM (
        SELECT 'education' AS domain, lga, year, school_name AS item, enrollment_total AS amount
        FROM ({STAGE_EDUCATION_SQL})
        UNION ALL SELECT 'health', lga, year, facility_name, bed_capacity FROM ({STAGE_HEALTH_SQL})
        UNION ALL SELECT 'revenue', lga, year, year_month, total_revenue FROM ({STAGE_REVENUE_SQL}))
    LEFT JOIN lga_register ON lga = lga_name)
SELECT domain, lga, year, outcome, min(lga_key) FILTER (outcome = 'loaded') AS lga_key,
    count(*) AS row_count, sum(amount)::BIGINT AS control_total
FROM judged
GROUP BY domain, lga, year, outcome"""

# Reconcile yearly revenue across all layers to show how much of it reaches the star schema.
REVENUE_RECONCILIATION = """
SELECT year, 'landing' AS layer, count(*) AS row_count, sum(total_revenue) AS total_revenue
FROM landing_revenue_raw GROUP BY year
UNION ALL
SELECT year, 'staging', count(*), sum(total_revenue)
FROM staging_revenue_clean GROUP BY year
UNION ALL
SELECT m.year, 'dwh', count(*), sum(f.total_revenue)
FROM dwh_fact_lga_month f JOIN dwh_dim_month m ON f.date_key = m.date_key GROUP BY m.year"""


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = REVENUE_RECONCILIATION
) -> DataFrame:
    """Run Spark SQL on a warehouse, building the integrated one first if given only extracts."""
    warehouse = Warehouse(spark, data_dir)
    stored_fact = layers.find_stored_fact(warehouse, *FACTS)
    return (warehouse if stored_fact else _integrated_warehouse(spark, data_dir)).sql(
        statement
    )


WAREHOUSE_SQL_SQL = f"""
SELECT year, layer, count(*) AS row_count, sum(total_revenue)::BIGINT AS total_revenue
FROM (
    SELECT year, 'landing' AS layer, total_revenue FROM revenue_raw
    UNION ALL SELECT year, 'staging', total_revenue FROM ({STAGE_REVENUE_SQL})
    UNION ALL SELECT date_key // 100, 'dwh', total_revenue FROM ({BUILD_INTEGRATED_WAREHOUSE_SQL}))
GROUP BY ALL"""


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw LGA names across all three domains."""
    return dimensions.lga_members(read_domains(spark, data_dir).values())


UNION_DISTINCT_SQL = """
SELECT lga AS lga_name FROM education_raw
UNION SELECT lga FROM health_raw
UNION SELECT lga FROM revenue_raw"""


def extend_dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new LGA names from all domains to the register and return it with an ``is_new`` flag."""
    warehouse = Warehouse.scratch(spark)
    register_df = read_extract(spark, data_dir, "lga_register")
    table = warehouse.declare(CONFORMED_DIM_LGA)
    table.append(register_df)
    metrics.extend_dim_lga(warehouse, read_domains(spark, data_dir))
    existing_keys_df = register_df.select("lga_key", lit(False).alias("is_new"))
    return table.read().join(existing_keys_df, "lga_key", "left").fillna(True, "is_new")


EXTEND_DIM_LGA_SQL = f"""
SELECT lga_key, lga_name, false AS is_new FROM lga_register
UNION ALL
SELECT (SELECT greatest(max(lga_key), 0) FROM lga_register) + row_number() OVER (ORDER BY lga_name),
    lga_name, true
FROM ({UNION_DISTINCT_SQL}) ANTI JOIN lga_register USING (lga_name)
WHERE length(lga_name) <= 50"""


def conformed_dim_lga(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Build the conformed LGA dimension, with surrogate keys, from all domains for the period."""
    members_df = dimensions.lga_members(
        read_period_domains(spark, data_dir, period).values()
    )
    return dimensions.with_surrogate_keys(members_df, "lga_key")


CONFORMED_DIM_LGA_SQL = f"{WITH_PERIOD_STAR} FROM dim_lga"


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the month dimension derived from the revenue records."""
    warehouse = Warehouse.scratch(spark)
    revenue = with_period(read_cleaned(spark, data_dir, "revenue"))
    layers.extend_dimension(warehouse, DIM_MONTH, dimensions.month_members(revenue))
    return warehouse.read(DIM_MONTH.name)


DIM_MONTH_SQL = f"""
SELECT DISTINCT replace(year_month, '-', '')::BIGINT AS date_key, year, month, year_month
FROM ({STAGE_REVENUE_SQL})
WHERE year_month IS NOT NULL"""


def star_join(spark: SparkSession, data_dir: str, period: Period = PERIOD) -> DataFrame:
    """Join the period's fact to the LGA and month dimensions, without writing a warehouse."""
    dim_lga_df = conformed_dim_lga(spark, data_dir, period)
    fact_df = facts.metrics_without_ids(
        read_period_domains(spark, data_dir, period), dim_lga_df, period
    )
    dimensions_by_key = {
        "lga_key": dim_lga_df,
        "date_key": dimensions.month_member_for_period(spark, period),
    }
    return facts.star_join(fact_df, dimensions_by_key).select(*_STAR_COLUMNS)


STAR_JOIN_SQL = METRICS_STAR_WITHOUT_IDS_SQL


def join_domains(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Join the period's row-level school, facility and revenue measures on LGA."""
    return facts.join_domains(
        **facts.select_domain_measures(read_period_domains(spark, data_dir, period))
    )


JOIN_DOMAINS_SQL = (
    f"{WITH_PERIOD_STAR} SELECT lga_name AS lga, {', '.join(METRICS)} FROM star"
)


def stamp_period(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return the reporting period's revenue rows with ``date_key`` added."""
    return facts.with_period_key(
        read_period_domains(spark, data_dir, period)["revenue"], period
    )


STAMP_PERIOD_SQL = (
    f"{WITH_PERIOD_STAR} SELECT *, {PERIOD.key}::BIGINT AS date_key FROM revenue"
)


def report_top_lgas(
    spark: SparkSession, data_dir: str, period: Period = PERIOD, top: int = 5
) -> DataFrame:
    """Return the ``top`` LGAs by total enrollment in the period's fact rows."""
    return reports.get_top_lgas(_lga_metrics(spark, data_dir, period), top)


_TOP_LGAS = """
SELECT lga_name, sum(enrollment_total)::BIGINT AS total_students
GROUP BY lga_name
ORDER BY total_students DESC NULLS FIRST, lga_name
LIMIT 5"""
REPORT_TOP_LGAS_SQL = f"{WITH_PERIOD_STAR} FROM star {_TOP_LGAS}"


def report_pupil_teacher_ratio(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return each LGA's mean pupil-teacher ratio over the period's fact rows, highest first."""
    return reports.pupil_teacher_ratio(_lga_metrics(spark, data_dir, period))


_RATIOS = """
SELECT lga_name,
    round(avg(enrollment_total / nullif(teachers_total, 0))::DECIMAL(38, 10), 1)::DOUBLE
        AS pupil_teacher_ratio
GROUP BY lga_name
ORDER BY pupil_teacher_ratio DESC NULLS FIRST, lga_name"""
REPORT_PUPIL_TEACHER_RATIO_SQL = f"{WITH_PERIOD_STAR} FROM star {_RATIOS}"


def report_health_vs_revenue(
    spark: SparkSession, data_dir: str, period: Period = PERIOD
) -> DataFrame:
    """Return health staff and revenue for each fact row in the period, lowest staffing first."""
    warehouse = Warehouse(spark, data_dir)
    if published.reportable_fact(warehouse):
        return reports.health_vs_revenue(
            published.read_counted_services(warehouse, period)
        )
    domain_dfs = read_period_domains(spark, data_dir, period)
    metric_counts_df = facts.counted_metrics(
        domain_dfs, ["doctors", "nurses", "total_revenue"]
    )
    return reports.health_vs_revenue(metric_counts_df)


_HEALTH_VS_REVENUE = """
SELECT lga_name, coalesce(doctors, 0) + coalesce(nurses, 0) AS health_staff,
    total_revenue / 1e9 AS revenue_billions
ORDER BY health_staff, lga_name, revenue_billions NULLS FIRST"""
REPORT_HEALTH_VS_REVENUE_SQL = f"{WITH_PERIOD_STAR} FROM star {_HEALTH_VS_REVENUE}"


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    period: Period = PERIOD,
    top: int = 5,
    location: str | None = None,
) -> DataFrame:
    """Write the three reports over all periods of a stored star schema and return their union.

    Reports are written to the warehouse at ``location`` (a scratch warehouse by default). The star
    schema is read from that warehouse, falling back to ``data_dir``. If neither has one, it is
    built for ``period`` and the following month.
    """
    target = Warehouse(spark, location) if location else Warehouse.scratch(spark)
    source = next(
        filter(published.reportable_fact, [target, Warehouse(spark, data_dir)]), None
    )
    if source is None:
        for month in (period, period.following):
            metrics.append_period(target, read_domains(spark, data_dir), month)
    published.publish_reports(source or target, top, into=target)
    return published.read_reports(target)


PUBLISH_REPORTS_SQL = f"""
{WITH_BOTH_PERIODS}
SELECT 'top_lgas' AS report, * FROM (FROM both_periods {_TOP_LGAS})
UNION ALL BY NAME SELECT 'pupil_teacher_ratio' AS report, * FROM (FROM both_periods {_RATIOS})
UNION ALL BY NAME
SELECT 'health_vs_revenue' AS report, * FROM (FROM both_periods {_HEALTH_VS_REVENUE})"""


def _lga_metrics(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if published.reportable_fact(warehouse):
        return published.read_lga_metrics(warehouse, period)
    return reports.compute_lga_metrics_from_domains(
        read_period_domains(spark, data_dir, period)
    )


def _period_warehouse(spark: SparkSession, data_dir: str, period: Period) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    metrics.build_metrics_star(warehouse, read_domains(spark, data_dir), period)
    return warehouse


def _integrated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    metrics.build_integrated_warehouse(warehouse, read_domains(spark, data_dir))
    return warehouse
