"""Jobs that each apply one warehouse table operation to the raw data and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starhouse.functions.periods import period_key
from starhouse.operators import dimensions
from starhouse.operators.audits import count_rows_by_stage
from starhouse.operators.facts import has_storable_lga, lookup_lga
from starhouse.operators.staging import stage_revenue, with_period
from starhouse.plans import layers
from starhouse.queries._inputs import YEAR, read_cleaned, read_landed, read_staged
from starhouse.queries.education_star import DIM_LGA_SQL
from starhouse.queries.metrics_star import DIM_MONTH_SQL
from starhouse.queries.staging import STAGE_HEALTH_SQL, STAGE_REVENUE_SQL
from starhouse.schemas import CONFORMED_DIM_LGA, DIM_LGA, DIM_MONTH, FACT_LGA_MONTH
from starhouse.sources.extracts import read_extract
from starhouse.sources.warehouse import Warehouse

_HEALTH_LANDING_TABLE = layers.landing_table("health")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facility returns to the landing table and read back only the keys and bed capacity."""
    table = Warehouse.scratch(spark).table(_HEALTH_LANDING_TABLE)
    table.replace(read_landed(spark, data_dir, "health"))
    return table.read().select("lga", "facility_name", "year", "bed_capacity")


SCAN_TABLE_SQL = "SELECT lga, facility_name, year, bed_capacity FROM health_raw"


def scan_query(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Stage facility returns and sum staff per LGA for ``year`` with a parameterized SQL query."""
    warehouse = Warehouse.scratch(spark)
    layers.rebuild_staging(warehouse, "health", read_landed(spark, data_dir, "health"))
    query = """
        SELECT lga, sum(health_staff) AS health_staff
        FROM staging_health_clean WHERE year = :year GROUP BY lga"""
    return warehouse.sql(query, {"year": year})


SCAN_QUERY_SQL = f"""
SELECT lga, sum(health_staff)::BIGINT AS health_staff
FROM ({STAGE_HEALTH_SQL}) WHERE year = {YEAR} GROUP BY lga"""


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facility returns in two batches: the historical backfill, then the reporting year."""
    table = Warehouse.scratch(spark).table(_HEALTH_LANDING_TABLE)
    health_df = read_landed(spark, data_dir, "health")
    is_reporting_year = col("year").eqNullSafe(YEAR)
    table.append(health_df.filter(~is_reporting_year))
    table.append(health_df.filter(is_reporting_year))
    return table.read()


SINK_APPEND_SQL = "SELECT * FROM health_raw"


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw revenue and stage it in place, overwriting both the data and the schema."""
    table = Warehouse.scratch(spark).table(layers.staging_table("revenue"))
    table.replace(read_landed(spark, data_dir, "revenue"))
    table.replace(stage_revenue(table.read()))
    return table.read()


SINK_REPLACE_SQL = STAGE_REVENUE_SQL


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a populated LGA dimension, restarting its surrogate keys at 1."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.declare(DIM_LGA)
    table.append(read_extract(spark, data_dir, "lga_register"))
    table.truncate()
    layers.extend_dimension(
        warehouse, DIM_LGA, dimensions.lga_members([read_cleaned(spark, data_dir)])
    )
    return table.read()


TRUNCATE_RELOAD_SQL = DIM_LGA_SQL


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert registered LGAs' monthly revenue into the typed fact table; other measures are null."""
    revenue_df = read_staged(spark, data_dir, "revenue").dropna(subset="year_month")
    warehouse = _create_warehouse_with_dimensions(spark, data_dir)
    monthly_revenue_df = (
        lookup_lga(revenue_df, warehouse.read(CONFORMED_DIM_LGA.name))
        .groupBy("lga_key", period_key("year_month").alias("date_key"))
        .agg(F.sum("total_revenue").alias("total_revenue"))
    )
    layers.append_fact(
        warehouse, FACT_LGA_MONTH, monthly_revenue_df.hint("rebalance", "date_key")
    )
    return warehouse.read(FACT_LGA_MONTH.name)


INSERT_SELECT_SQL = f"""
SELECT lga_key, replace(year_month, '-', '')::BIGINT AS date_key,
    NULL::BIGINT AS enrollment_total, NULL::BIGINT AS teachers_total, NULL::BIGINT AS doctors,
    NULL::BIGINT AS nurses, sum(total_revenue)::BIGINT AS total_revenue
FROM ({STAGE_REVENUE_SQL}) JOIN lga_register ON lga = lga_name
WHERE year_month IS NOT NULL
GROUP BY lga_key, year_month"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the LGA dimension from the register and insert new LGAs from cleaned facility returns."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.declare(CONFORMED_DIM_LGA)
    table.append(read_extract(spark, data_dir, "lga_register"))
    health_df = read_cleaned(spark, data_dir, "health").filter(has_storable_lga())
    layers.extend_dimension(
        warehouse, CONFORMED_DIM_LGA, dimensions.lga_members([health_df])
    )
    return table.read()


INSERT_IF_ABSENT_SQL = f"""
SELECT lga_key, lga_name FROM lga_register
UNION ALL
SELECT (SELECT greatest(max(lga_key), 0) FROM lga_register) + row_number() OVER (ORDER BY lga), lga
FROM (SELECT lga FROM ({STAGE_HEALTH_SQL}) EXCEPT SELECT lga_name FROM lga_register)
WHERE length(lga) <= 50"""


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a star schema with loaded dimensions and an empty fact; return per-table row counts."""
    warehouse = _create_warehouse_with_dimensions(spark, data_dir)
    warehouse.declare(FACT_LGA_MONTH)
    return _count_rows_by_table(warehouse)


CREATE_STAR_TABLES_SQL = f"""
SELECT 'dwh.dim_lga' AS stage, count(*) AS row_count FROM lga_register
UNION ALL SELECT 'dwh.dim_month', count(*) FROM ({DIM_MONTH_SQL})
UNION ALL SELECT 'dwh.fact_lga_month', 0"""


def reset_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load health data, reset the warehouse, then load revenue; return per-table row counts."""
    warehouse = Warehouse.scratch(spark)
    for domain in ("health", "revenue"):
        warehouse.reset()
        layers.land_domains(warehouse, {domain: read_landed(spark, data_dir, domain)})
        layers.rebuild_staging(warehouse, domain)
    return _count_rows_by_table(warehouse)


RESET_LAYERS_SQL = f"""
SELECT 'landing.revenue_raw' AS stage, count(*) AS row_count FROM revenue_raw
UNION ALL SELECT 'staging.revenue_clean', count(*) FROM ({STAGE_REVENUE_SQL})"""


def _create_warehouse_with_dimensions(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    members_by_dimension = {
        CONFORMED_DIM_LGA: read_extract(spark, data_dir, "lga_register"),
        DIM_MONTH: dimensions.month_members(
            with_period(read_cleaned(spark, data_dir, "revenue"))
        ),
    }
    layers.extend_dimensions(warehouse, members_by_dimension)
    return warehouse


def _count_rows_by_table(warehouse: Warehouse) -> DataFrame:
    return count_rows_by_stage(
        {name: warehouse.read(name) for name in warehouse.table_names()}
    )
