"""Column groups, record schemas and star schema table definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maximum lengths, in characters, of the warehouse's string columns.
LGA_WIDTH = 50
MONTH_WIDTH = 20
YEAR_MONTH_WIDTH = 10

SCHOOL_TEXT_COLUMNS = ("lga", "school_name", "school_type", "ownership")
COUNT_COLUMNS = (
    "enrollment_total",
    "enrollment_male",
    "enrollment_female",
    "teachers_total",
    "teachers_male",
    "teachers_female",
    "classrooms",
)
INDICATOR_COLUMNS = (
    "student_teacher_ratio",
    "female_enrollment_pct",
    "female_teacher_pct",
)

# Maps each reported total to the component columns that should sum to it.
HEADCOUNT_COMPONENTS = {
    "enrollment_total": ("enrollment_male", "enrollment_female"),
    "teachers_total": ("teachers_male", "teachers_female"),
}
TOTAL_COMPONENTS = {
    **HEADCOUNT_COMPONENTS,
    "total_revenue": ("igr_collected", "federal_allocation"),
}

# Source records have no IDs: a school's natural key is its LGA and name, and it reports annually.
SCHOOL_KEY = ("lga", "school_name")
RETURN_KEY = (*SCHOOL_KEY, "year")
RETURN_FIELDS = ("school_type", "ownership", *COUNT_COLUMNS)
SCHOOL_ATTRIBUTES = ("school_name", "school_type", "ownership", "lga_name")
FACILITY_ATTRIBUTES = ("facility_name", "facility_type", "ownership", "lga_name")

# Measures that each domain contributes to the cross-domain fact table.
DOMAIN_MEASURES = {
    "education": ("enrollment_total", "teachers_total"),
    "health": ("doctors", "nurses"),
    "revenue": ("total_revenue",),
}
METRICS = tuple(name for names in DOMAIN_MEASURES.values() for name in names)

# The column that identifies each domain's records within an LGA and year.
DOMAIN_ITEM_COLUMNS = {
    "education": "school_name",
    "health": "facility_name",
    "revenue": "month",
}


def _fields(data_type: DataType, names: tuple[str, ...]) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), names)


def _long_fields(*names: str) -> list[StructField]:
    return _fields(LongType(), names)


def _double_fields(*names: str) -> list[StructField]:
    return _fields(DoubleType(), names)


EDUCATION = StructType(
    _string_fields(*SCHOOL_TEXT_COLUMNS) + _long_fields(*COUNT_COLUMNS, "year")
)
EDUCATION_LANDING = StructType(EDUCATION.fields + _string_fields("source_file"))
CORRECTIONS = StructType(
    _long_fields("submission_id")
    + [StructField("submitted_at", TimestampType())]
    + EDUCATION.fields
)
CORRECTED_RETURNS = StructType(
    CORRECTIONS.fields
    + _double_fields(*INDICATOR_COLUMNS)
    + _string_fields("source_file", "outcome")
)
CSV_LINES = StructType(
    _string_fields("source_file")
    + _long_fields("line_no")
    + _string_fields("line_text")
)
HEALTH = StructType(
    _string_fields("lga", "facility_name", "facility_type", "ownership")
    + _long_fields("doctors", "nurses", "bed_capacity", "year")
)
REVENUE = StructType(
    _string_fields("lga", "month")
    + _long_fields("igr_collected", "federal_allocation", "total_revenue", "year")
)

# Source and landing schemas for each domain.
RECORD_SCHEMAS = {"education": EDUCATION, "health": HEALTH, "revenue": REVENUE}
LANDING_SCHEMAS = {
    domain: StructType(schema.fields + _string_fields("source_file"))
    for domain, schema in RECORD_SCHEMAS.items()
}


@dataclass(frozen=True, eq=False)
class StarTable:
    """Definition of a dimension or fact table: its name, schema and constraints."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    dimensions: tuple[StarTable, ...] = ()
    partition_by: str | None = None

    @property
    def key(self) -> str:
        """The surrogate key of a dimension."""
        (key,) = self.primary_key
        return key


# Education star schema. It retains returns with no LGA, so its LGA dimension allows a null name.
DIM_LGA = StarTable(
    "dwh.dim_lga",
    StructType(_long_fields("lga_key") + _string_fields("lga_name")),
    primary_key=("lga_key",),
)
DIM_YEAR = StarTable(
    "dwh.dim_year",
    StructType(_long_fields("date_key", "year")),
    primary_key=("date_key",),
)
DIM_SCHOOL = StarTable(
    "dwh.dim_school",
    StructType(_long_fields("school_key") + _string_fields(*SCHOOL_ATTRIBUTES)),
    primary_key=("school_key",),
)
FACT_EDUCATION = StarTable(
    "dwh.fact_education",
    StructType(
        _long_fields("school_key", "lga_key", "date_key")
        + _long_fields("enrollment_total", "enrollment_male", "enrollment_female")
        + _double_fields("female_enrollment_pct")
        + _long_fields("teachers_total", "teachers_male", "teachers_female")
        + _double_fields("female_teacher_pct")
        + _long_fields("classrooms")
        + _double_fields("student_teacher_ratio")
    ),
    dimensions=(DIM_SCHOOL, DIM_LGA, DIM_YEAR),
    partition_by="date_key",
)

# Cross-domain star schemas.
CONFORMED_DIM_LGA = StarTable(
    DIM_LGA.name,
    DIM_LGA.schema,
    primary_key=("lga_key",),
    unique=("lga_name",),
    required=("lga_name",),
    widths={"lga_name": LGA_WIDTH},
)
DIM_MONTH = StarTable(
    "dwh.dim_month",
    StructType(
        _long_fields("date_key", "year") + _string_fields("month", "year_month")
    ),
    primary_key=("date_key",),
    unique=("year_month",),
    widths={"month": MONTH_WIDTH, "year_month": YEAR_MONTH_WIDTH},
)
FACT_METRICS = StarTable(
    "dwh.fact_metrics",
    StructType(_long_fields("fact_id", "lga_key", "date_key", *METRICS)),
    primary_key=("fact_id",),
    dimensions=(CONFORMED_DIM_LGA, DIM_MONTH),
    partition_by="date_key",
)
FACT_LGA_MONTH = StarTable(
    "dwh.fact_lga_month",
    StructType(_long_fields("lga_key", "date_key", *METRICS)),
    primary_key=("lga_key", "date_key"),
    dimensions=(CONFORMED_DIM_LGA, DIM_MONTH),
    partition_by="date_key",
)

# Current returns star schema. A correction may change school_key, but never the LGA or school name.
FACT_RETURNS = StarTable(
    "dwh.fact_returns",
    StructType(
        FACT_EDUCATION.schema.fields
        + _string_fields("school_name")
        + CORRECTIONS.fields[:2]
    ),
    primary_key=("lga_key", "school_name", "date_key"),
    required=("school_key",),
    dimensions=(DIM_SCHOOL, CONFORMED_DIM_LGA, DIM_YEAR),
    partition_by="date_key",
)

# One fact table per domain at its own grain, with the LGA register as a conformed dimension.
DIM_FACILITY = StarTable(
    "dwh.dim_facility",
    StructType(_long_fields("facility_key") + _string_fields(*FACILITY_ATTRIBUTES)),
    primary_key=("facility_key",),
    required=("facility_name", "lga_name"),
    widths={"lga_name": LGA_WIDTH},
)


def _define_domain_fact(
    name: str, measures: list[StructField], *dimensions: StarTable
) -> StarTable:
    foreign_keys = tuple(dimension.key for dimension in dimensions)
    schema = StructType(_long_fields(*foreign_keys) + measures)
    return StarTable(
        name,
        schema,
        required=foreign_keys,
        dimensions=dimensions,
        partition_by="date_key",
    )


DOMAIN_FACTS = {
    "education": _define_domain_fact(
        "dwh.fact_school", FACT_EDUCATION.schema.fields[3:], *FACT_RETURNS.dimensions
    ),
    "health": _define_domain_fact(
        "dwh.fact_facility",
        _long_fields("doctors", "nurses", "bed_capacity", "health_staff"),
        DIM_FACILITY,
        CONFORMED_DIM_LGA,
        DIM_YEAR,
    ),
    "revenue": _define_domain_fact(
        "dwh.fact_revenue",
        _long_fields("igr_collected", "federal_allocation", "total_revenue"),
        CONFORMED_DIM_LGA,
        DIM_MONTH,
    ),
}

# Groups of fact tables that share dimensions and can therefore share a warehouse.
STAR_SCHEMAS = (
    (FACT_EDUCATION,),
    (FACT_METRICS,),
    (FACT_LGA_MONTH,),
    (FACT_RETURNS,),
    tuple(DOMAIN_FACTS.values()),
)
FACTS = tuple(fact for star_schema in STAR_SCHEMAS for fact in star_schema)
