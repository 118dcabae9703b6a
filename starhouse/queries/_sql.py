"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations

from starhouse.schemas import RECORD_SCHEMAS

MONTHS = (
    "['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',"
    " 'October', 'November', 'December']"
)
COUNT_LIST = (
    "enrollment_total, enrollment_male, enrollment_female,"
    " teachers_total, teachers_male, teachers_female, classrooms"
)

_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def stripped(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def titled(expr: str) -> str:
    tokens = rf"regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+')"
    capitalised = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return (
        f"(CASE WHEN {expr} = '' THEN '' ELSE array_to_string({capitalised}, '') END)"
    )


def proper_name(expr: str) -> str:
    return titled(stripped(expr))


def round_two_places(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def or_one(divisor: str) -> str:
    return f"if({divisor} = 0, 1, {divisor})"


def divide_if_positive(dividend: str, divisor: str) -> str:
    return f"(CASE WHEN {divisor} > 0 THEN ({dividend})::DOUBLE / ({divisor}) END)"


def mean(indicator: str) -> str:
    """Return SQL for the exact mean of an indicator with two decimal places."""
    return (
        f"sum(round({indicator} * 100)::HUGEINT)::DOUBLE / (100 * count({indicator}))"
    )


def rounded_mean(indicator: str, digits: int) -> str:
    scaled_sum = f"sum(round({indicator} * 100)::HUGEINT)::DOUBLE"
    return f"round_even({scaled_sum} / ({10 ** (2 - digits)} * count({indicator})), 0) / {10**digits}"


def cleaned_returns(source_sql: str) -> str:
    return f"""
SELECT * REPLACE (
    {proper_name("lga")} AS lga,
    {stripped("school_name")} AS school_name,
    {stripped("school_type")} AS school_type,
    {stripped("ownership")} AS ownership)
FROM ({source_sql})"""


def with_indicators(source_sql: str) -> str:
    enrollment = or_one("enrollment_total")
    teachers = or_one("teachers_total")
    return f"""
SELECT *,
    {round_two_places(f"enrollment_total / {teachers}")} AS student_teacher_ratio,
    {round_two_places(f"enrollment_female / {enrollment} * 100")} AS female_enrollment_pct,
    {round_two_places(f"teachers_female / {teachers} * 100")} AS female_teacher_pct
FROM ({source_sql})"""


def csv_fields(domain: str) -> str:
    """Return SQL that parses non-blank lines into fields (null if malformed) and joins the file header."""
    return f"""
WITH lines AS (
    SELECT *, line_no > min(line_no) OVER (PARTITION BY source_file) AS is_record,
        if(is_record, line_text, ltrim(line_text, chr(65279))) || ',' AS closed
    FROM {domain}_csv
    WHERE replace(line_text, ' ', '') <> ''),
split AS (
    SELECT *,
        CASE WHEN regexp_full_match(closed, '(?:{_FIELD},)+') THEN list_transform(
            regexp_extract_all(closed, '{_FIELD},', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM lines)
SELECT line.source_file, line.line_no, line.line_text, line.is_record, head.fields AS header,
    line.fields = head.fields AS is_like_header,
    list_transform(line.fields, lambda f: CASE WHEN f NOT IN
        ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN f END) AS fields
FROM split line JOIN split head ON line.source_file = head.source_file AND NOT head.is_record"""


def csv_records(domain: str) -> str:
    """Return SQL that selects each record's fields as strings, with its rejection reason, if any."""
    column_names = RECORD_SCHEMAS[domain].names
    return f"""
SELECT *,
    CASE WHEN header IS NULL OR NOT list_contains(header, 'lga') THEN 'bad_header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN len(fields) > len(header) THEN 'surplus_fields'
         WHEN len(list_filter([{", ".join(_numeric_columns(domain))}],
                  lambda v: NOT regexp_full_match(v, '-?[0-9]{{1,18}}([.]0)?'))) > 0
              THEN 'bad_number' END AS reason
FROM (
    SELECT *, {", ".join(f"fields[list_position(header, '{c}')] AS {c}" for c in column_names)}
    FROM ({csv_fields(domain)})
    WHERE is_record)"""


def accepted_records(domain: str) -> str:
    typed_columns = (
        (
            f"replace({name}, '.0', '')::BIGINT AS {name}"
            if name in _numeric_columns(domain)
            else name
        )
        for name in RECORD_SCHEMAS[domain].names
    )
    select_list = ", ".join([*typed_columns, "source_file"])
    return f"SELECT {select_list} FROM ({csv_records(domain)}) WHERE reason IS NULL"


def _numeric_columns(domain: str) -> list[str]:
    return [
        field.name
        for field in RECORD_SCHEMAS[domain]
        if field.dataType.typeName() == "long"
    ]
