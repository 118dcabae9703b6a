"""Synthetic test extracts, far dirtier than real data. All data quality issues are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow.parquet as pq

from starhouse.functions.periods import MONTH_NAMES
from starhouse.schemas import EDUCATION, RECORD_SCHEMAS
from starhouse.sources.extracts import EXTRACT_SCHEMAS
from tests.helpers import make_arrow_table

HEADER = ",".join(EDUCATION.names)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The last two sort differently by code point than by UTF-16 code unit.
AREAS = [
    "Harbour",
    "Port-East O'Neil",
    "2Nd Ward",
    "Ñandú",
    "Upper Vale",
    "Lower Vale",
    "L" + "o" * 48 + "é",
    "\N{FULLWIDTH DIGIT ONE} Delta",
    "\N{SCHOOL} Delta",
]
EDGE_CASE_AREAS = [
    None,
    "",
    " ",
    "Harbor",
    "Upper  Vale",
    "Nan\N{COMBINING TILDE}du",
    "W" + "o" * 50,
]
EDGE_CASE_NAMES = [
    None,
    "",
    "\t",
    "Shared School",
    "shared school",
    "Annex " + "see letter " * 30,
]
WHITESPACE_CHARS = [
    " ",
    "\t",
    "\n",
    "\x1f",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]

CSV_FILES = {
    "plain.csv": [
        HEADER,
        "Harbour,Hill School,Primary,Public,100,50,50,4,2,2,3,2024",
        "Harbour,Hill School,Primary,Public,100,50,50,4,2,2,3,2024",
        ' harbour ,"Dock, ""B""",NA,"",212.0,-3,"7",007,N/A,"null",#N/A,2024.0',
        "Harbour,Shared School",
        "",
        None,
        "   ",
        "\t",
        ",,,,,,,,,,,",
        ",,,,,,,,,,,,",
        'Harbour,"Open quote,Primary',
        'Harbour,In"side,Primary',
        'Harbour,"After" text,Primary',
        'Harbour,Comma,Primary,Public,"1,250"',
        "Harbour,Word,Primary,Public,twelve",
        "Harbour,Padded,Primary,Public, 12",
        "Harbour,Fraction,Primary,Public,12.5",
        "Harbour,Two zeros,Primary,Public,12.00",
        "Harbour,Wide,Primary,Public,1,1,1,1,1,1," + "9" * 18,
        "Harbour,Too wide,Primary,Public,1,1,1,1,1,1," + "9" * 19,
        HEADER,
    ],
    "50% + more/é=1 [x].csv": [
        None,
        " ",
        f'{BOM}"year","lga",remarks,lga,"enrollment_total"',
        "2024,Upper Vale,1.5,Ignored,40",
        "2023,Lower Vale,2,,nan",
    ],
    "_marked.csv": [
        f"{BOM}lga,year",
        "Ñandú,2024",
        f"{BOM}Ñandú,2024",
        "back\\slash\rreturn,2024",
    ],
    "returns at the end.csv": ["year,lga", "2024,Harbour\r", "\r"],
    "return after a number.csv": ["lga,year", "Harbour,2024\r"],
    "lone mark.csv": [BOM, "lga,year", "Harbour,2024"],
    "": ["lga", "Nameless File"],
    "header only.csv": [HEADER],
    "blank.csv": ["", None],
    "broken header.csv": ['lga,"year', "Harbour,2024"],
    "no area.csv": ["LGA,year", "Harbour,2024", 'Harbour,"2024'],
}


def write_extracts(output_dir, extracts):
    """Write all extracts to ``output_dir``, using an empty table for any not provided."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = make_arrow_table(extracts.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB over the extracts in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def generate_edge_case_extracts(seed=7):
    """Generate data with nulls, duplicates, ties, padding and skew (a third of rows in one LGA)."""
    rng = random.Random(seed)
    returns = _generate_returns(rng)
    files = [f"returns_{i:02d}.csv" for i in range(60)]
    raw_rows = [(*row, rng.choice(files)) for row in returns]
    duplicate_file_rows = [
        (*row[:-1], name)
        for row in raw_rows
        if row[-1] == files[3]
        for name in ("a", "z")
    ]
    extracts = {
        "education_raw": _add_duplicates(rng, raw_rows + duplicate_file_rows),
        # Skip every other line number.
        "education_csv": [
            (name, 2 * index + 1, text)
            for name, lines in CSV_FILES.items()
            for index, text in enumerate(lines)
        ],
        "education_corrections": _add_duplicates(
            rng, _generate_corrections(rng, returns)
        ),
        "health_raw": _add_duplicates(rng, _generate_facilities(rng)),
        "revenue_raw": _add_duplicates(rng, _generate_revenue(rng)),
        "lga_register": [
            (2**33, "Dissolved"),
            *((7 * i + 1, area) for i, area in enumerate(AREAS[:-2])),
        ],
    }
    for domain, schema in RECORD_SCHEMAS.items():
        lines = _generate_resubmitted_files(
            rng, schema.names, extracts[f"{domain}_raw"]
        )
        extracts[f"{domain}_csv"] = extracts.get(f"{domain}_csv", []) + lines
    return extracts


def _generate_resubmitted_files(rng, header, raw_rows):
    """Generate three CSV files that resubmit sampled rows, with changes and new LGAs and years."""
    sampled_rows = [row[: len(header)] for row in rng.sample(raw_rows, 25)]
    lines = []
    for name in ("_late.csv", "b.csv", "c.csv"):
        rows = [_corrupt_row(rng, row[0], row[1:-1], row[-1]) for row in sampled_rows]
        rows += [("New Town", *rows[0][1:-1], 2030), rows[1], header]
        records = (
            ("" if v is None else str(v).replace("\n", " ") for v in row)
            for row in rows
        )
        csv_lines = [
            ",".join(header),
            *(",".join(f'"{field}"' for field in row) for row in records),
        ]
        lines += [
            (name, line_number, text) for line_number, text in enumerate(csv_lines, 1)
        ]
    return lines


def _generate_returns(rng):
    rows = []
    for i in range(120):
        area = AREAS[0] if i % 3 == 0 else rng.choice(AREAS)
        school_type = rng.choice(
            ["Primary", "Primary", "Junior Secondary", "Senior Secondary"]
        )
        size = rng.choice([100, 150, 200, 200, 400, 900])
        for year in rng.choices(range(2019, 2025), k=6) + [2024]:
            name = (
                rng.choice(EDGE_CASE_NAMES)
                if rng.random() < 0.05
                else f"School {i * 37}"
            )
            ownership = (
                "Public" if rng.random() < 0.8 else rng.choice(["Private", "Mission"])
            )
            rows.append(
                _corrupt_row(
                    rng,
                    area,
                    (name, school_type, ownership, *_generate_counts(rng, size)),
                    year,
                )
            )
    # Add schools that tie on ratio, some also on enrollment, and one with all-null counts.
    for name, size in zip("aBcDeFg", (1, 1, 1, 1, 2, 2, 3)):
        counts = (60 * size, 0, 60 * size, size, size, 0, 5)
        rows.append(("Level Field", name, "Primary", "Public", *counts, 2024))
    return [*rows, ("Silent Marsh", "Blank School", *[None] * 9, 2024)]


def _generate_counts(rng, size):
    boys, girls = (
        rng.choice([0] + [size // 2 + 5 * step for step in range(6)]) for _ in "bg"
    )
    men, women = rng.randrange(8), rng.randrange(12)
    return boys + girls, boys, girls, men + women, men, women, rng.randrange(12)


def _generate_corrections(rng, returns):
    midnight = datetime(2025, 5, 2, tzinfo=timezone.utc)
    rows = []
    for submission_id in range(150):
        original = returns[0] if submission_id % 3 == 0 else rng.choice(returns)
        counts = original[4:11] if rng.random() < 0.3 else _generate_counts(rng, 200)
        submitted_at = midnight + timedelta(
            seconds=rng.choice([-1, 0, 0, 1, 50_000, 90_000])
        )
        fields = _corrupt_row(rng, original[0], (*original[1:4], *counts), original[11])
        rows.append((submission_id, submitted_at, *fields))
    return rows


def _generate_facilities(rng):
    rows = []
    for _ in range(200):
        facility_type = rng.choice(["Hospital", "PHC", "Clinic"])
        counts = (rng.randrange(3), rng.randrange(4), rng.randrange(30))
        fields = (
            f"Facility {rng.randrange(9)}",
            facility_type,
            rng.choice(["Public", "Private"]),
        )
        year = rng.choice([2021, 2022, 2023, 2024])
        rows.append(_corrupt_row(rng, rng.choice(AREAS), (*fields, *counts), year))
    return [*rows, ("Silent Marsh", *[None] * 6, 2024)]


def _generate_revenue(rng):
    rows = []
    for area in AREAS:
        for year in range(2021, 2025):
            for month in rng.choices(
                [*MONTH_NAMES, "Jan", "January (late, see the note)"], k=4
            ):
                rows.append(_corrupt_row(rng, area, (month, 1, 2, 3), year))
            for month in MONTH_NAMES:
                igr = rng.randrange(3) * 10**9
                allocation = rng.randrange(1, 4) * 10**9 + 7
                rows.append(
                    _corrupt_row(
                        rng, area, (month, igr, allocation, igr + allocation), year
                    )
                )
    return [*rows, ("Silent Marsh", "May", None, None, None, 2024)]


def _corrupt_row(rng, area, fields, year):
    def corrupt_value(value):
        if value is None or rng.random() > 0.08:
            return value
        if isinstance(value, int):
            return rng.choice([None, 0, -value, value * 10])
        padded = rng.choice(WHITESPACE_CHARS) + value + rng.choice(WHITESPACE_CHARS)
        return rng.choice([None, value.upper(), value.lower(), padded, padded])

    if rng.random() < 0.04:
        area = rng.choice(EDGE_CASE_AREAS)
    if rng.random() < 0.03:
        year = rng.choice([None, 0, 24, 2042, 20244])
    return (corrupt_value(area), *map(corrupt_value, fields), year)


def _add_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(all_rows)
    return all_rows
