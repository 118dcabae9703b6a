"""Pure-Python reference implementations of the reports, based on their documented rules.

This module shares no code with the library or its SQL. Each public function is named after a job,
takes a ``Records`` instance and yields the job's expected rows.
"""

from __future__ import annotations

import itertools
import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from types import SimpleNamespace

import pyarrow.parquet as pq

MONTHS = "January February March April May June July August September October November December"
MONTH_NUMBERS = {name: number for number, name in enumerate(MONTHS.split(), 1)}
HEADCOUNT_COLUMN_GROUPS = [
    [f"{prefix}_{suffix}" for suffix in ("total", "male", "female")]
    for prefix in ("enrollment", "teachers")
]
COUNT_COLUMNS = [*HEADCOUNT_COLUMN_GROUPS[0], *HEADCOUNT_COLUMN_GROUPS[1], "classrooms"]
YEARS = range(2019, 2025)


class _Row(SimpleNamespace):
    def __getitem__(self, names):
        columns = names.split() if isinstance(names, str) else names
        return tuple(getattr(self, name) for name in columns)

    def but(self, **overrides):
        return _Row(**{**vars(self), **overrides})

    def values(self):
        return tuple(vars(self).values())


class Records:
    """Extracts loaded from a directory: ``raw`` and staged rows, current returns and corrections."""

    def __init__(self, folder):
        def read_extract(name):
            return [
                _Row(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        self.raw = {
            domain: read_extract(f"{domain}_raw")
            for domain in ("education", "health", "revenue")
        }
        staged = (
            [_clean_row(row) for row in _deduplicate(rows)]
            for rows in self.raw.values()
        )
        self.returns, self.facilities, self.revenue = staged
        self.register = [row.lga_name for row in read_extract("lga_register")]
        self.current = _get_latest_records(
            self.returns, ["source_file", "school_type", "ownership", *COUNT_COLUMNS]
        )
        submissions = map(_clean_row, read_extract("education_corrections"))
        self.corrections = _get_latest_records(
            submissions, ["submitted_at", "submission_id"]
        )


def _deduplicate(rows):
    return list({row.values(): row for row in rows}.values())


def _clean_row(row):
    fields = {name: value for name, value in vars(row).items() if name != "source_file"}
    trimmed = {
        name: value.strip() for name, value in fields.items() if isinstance(value, str)
    }
    row = row.but(
        **{k: v.title() if k in ("lga", "month") else v for k, v in trimmed.items()}
    )
    if hasattr(row, "doctors"):
        return row.but(health_staff=(row.doctors or 0) + (row.nurses or 0))
    if hasattr(row, "month"):
        has_valid_period = (
            row.month in MONTH_NUMBERS and 1000 <= (row.year or 0) <= 9999
        )
        return row.but(
            index=(
                12 * row.year + MONTH_NUMBERS[row.month] - 1
                if has_valid_period
                else None
            )
        )

    def compute_indicator(numerator, denominator, scale):
        if None in (numerator, denominator):
            return None
        return round(numerator / (denominator or 1) * scale * 100) / 100

    return row.but(
        ratio=compute_indicator(row.enrollment_total, row.teachers_total, 1),
        girls_pct=compute_indicator(row.enrollment_female, row.enrollment_total, 100),
        women_pct=compute_indicator(row.teachers_female, row.teachers_total, 100),
    )


def _has_valid_key(row):
    return bool(row.lga and row.school_name and row.year is not None)


def _get_latest_records(rows, order_by):
    groups = _group_by(filter(_has_valid_key, rows), "lga school_name year").values()
    return [
        max(group, key=lambda row: [(v is not None, v) for v in row[order_by]])
        for group in groups
    ]


def _group_by(rows, names):
    groups = defaultdict(list)
    for row in rows:
        groups[row[names]].append(row)
    return groups


def _drop_nulls(rows, names):
    return [row for row in rows if None not in row[names]]


def _non_null_values(rows, column):
    return [getattr(row, column) for row in _drop_nulls(rows, column)]


def _sum(rows, column):
    return sum(values) if (values := _non_null_values(rows, column)) else None


def _mean(rows, column):
    return (
        statistics.fmean(values) if (values := _non_null_values(rows, column)) else None
    )


def _safe_divide(numerator, denominator, scale=1):
    return (
        scale * numerator / denominator
        if numerator is not None and (denominator or 0) > 0
        else None
    )


def _pct_change(current, previous):
    return (
        None
        if None in (current, previous)
        else _safe_divide(current - previous, previous, 100)
    )


def _rank(value, values, sign):
    if value is None:
        return None
    return 1 + sum(other is not None and sign * (other - value) > 0 for other in values)


def _format_year_month(month_index):
    return f"{month_index // 12}-{month_index % 12 + 1:02d}"


def _area_totals(records):
    domains = (records.returns, records.facilities, records.revenue)
    schools, facilities, revenue = (
        _group_by(_drop_nulls(rows, "lga year"), "lga year") for rows in domains
    )
    for key in {*schools, *facilities, *revenue}:
        yield _Row(
            lga=key[0],
            year=key[1],
            pupils=_sum(schools[key], "enrollment_total"),
            teachers=_sum(schools[key], "teachers_total"),
            staff=_sum(facilities[key], "health_staff"),
            revenue=_sum(revenue[key], "total_revenue"),
        )


def _time_series_by_school(rows):
    """Index each school's returns by year, keeping only the reporting years."""
    schools = _group_by((row for row in rows if row.year in YEARS), "lga school_name")
    return {
        school: {row.year: row for row in group} for school, group in schools.items()
    }


def lga_scorecard(records):
    for areas in _group_by(_area_totals(records), "year").values():
        ratios = [
            (
                _safe_divide(a.pupils, a.teachers),
                _safe_divide(a.staff, a.pupils, 1000),
                _safe_divide(a.revenue, a.pupils),
            )
            for a in areas
        ]
        for area, area_ratios in zip(areas, ratios):
            ranks = map(_rank, area_ratios, zip(*ratios), (1, -1, -1))
            yield (*area.values(), *area_ratios, *ranks)


def health_capacity(records):
    for key, group in _group_by(
        _drop_nulls(records.facilities, "lga year"), "lga year"
    ).items():
        type_counts = [
            sum(row.facility_type == kind for row in group)
            for kind in ("Hospital", "PHC")
        ]
        doctors, nurses, beds = (
            _sum(group, column) for column in ("doctors", "nurses", "bed_capacity")
        )
        no_doctor_count = sum(row.doctors == 0 for row in group)
        counts = *type_counts, len(group) - sum(type_counts)
        yield *key, *counts, doctors, nurses, beds, no_doctor_count, _safe_divide(
            beds, nurses
        )


def funding_priority_tiers(records):
    def dominates(a, b):
        diffs = a.staff - b.staff, a.revenue - b.revenue
        return max(diffs) <= 0 and min(diffs) < 0

    for remaining in _group_by(
        _drop_nulls(_area_totals(records), "staff revenue"), "year"
    ).values():
        for tier in (1, 2, 3):
            pareto_front = [
                area
                for area in remaining
                if not any(dominates(other, area) for other in remaining)
            ]
            yield from (
                (*area["lga year staff revenue"], tier) for area in pareto_front
            )
            remaining = [area for area in remaining if area not in pareto_front]


def revenue_staffing_correlation(records):
    def compute_ranks(values):
        return [
            sum(x < value for x in values) + values.count(value) / 2 for value in values
        ]

    for (year,), areas in _group_by(
        _drop_nulls(_area_totals(records), "staff revenue"), "year"
    ).items():
        series = _non_null_values(areas, "staff"), _non_null_values(areas, "revenue")
        if len(areas) < 3 or any(len(set(values)) == 1 for values in series):
            yield year, len(areas), None, None
        else:
            pearson, spearman = (
                statistics.correlation(*pair)
                for pair in (series, map(compute_ranks, series))
            )
            yield year, len(areas), pearson, spearman


def revenue_trend(records):
    for (lga,), group in _group_by(
        _drop_nulls(records.revenue, "lga index"), "lga"
    ).items():

        def sum_range(start, end, column="total_revenue", group=group):
            return _sum([row for row in group if start <= row.index <= end], column)

        for month in {row.index for row in group}:
            revenue = sum_range(month, month)
            window_sums = (
                sum_range(month - month % 12, month),
                sum_range(month - 11, month),
            )
            igr_share = _safe_divide(
                sum_range(month, month, "igr_collected"), revenue, 100
            )
            yield lga, _format_year_month(month), revenue, *window_sums, _pct_change(
                revenue, sum_range(month - 12, month - 12)
            ), igr_share


def revenue_gaps(records):
    reported = {
        row["lga index"] for row in _drop_nulls(records.revenue, "total_revenue")
    }
    expected = itertools.product(
        records.register, range(12 * YEARS.start, 12 * YEARS.stop)
    )
    for (lga, is_reported), run in itertools.groupby(
        expected, lambda key: (key[0], key in reported)
    ):
        months = [index for _, index in run]
        if not is_reported:
            yield lga, _format_year_month(months[0]), _format_year_month(
                months[-1]
            ), len(months)


def worst_staffed_schools(records):
    for key, group in _group_by(
        _drop_nulls(records.current, "ratio"), "lga year"
    ).items():
        group.sort(key=lambda row: (-row.ratio, -row.enrollment_total, row.school_name))
        for rank, row in enumerate(group[:5], 1):
            yield (
                *key,
                rank,
                *row["school_name enrollment_total teachers_total ratio"],
            )


def rank_schools(records):
    for peers in _group_by(_drop_nulls(records.current, "ratio"), "year").values():
        for row in peers:
            higher_ratio_lgas = [
                other.lga for other in peers if other.ratio > row.ratio
            ]
            ranks = 1 + len(higher_ratio_lgas), 1 + higher_ratio_lgas.count(row.lga)
            yield *row["lga school_name year ratio"], *ranks, 100 * (
                1 - len(higher_ratio_lgas) / len(peers)
            )


def find_enrollment_outliers(records):
    rows_with_enrollment = _drop_nulls(records.current, "enrollment_total")
    for peers in _group_by(rows_with_enrollment, "lga year school_type").values():
        median = statistics.median(row.enrollment_total for row in peers)
        mad = statistics.median(abs(row.enrollment_total - median) for row in peers)
        for row in peers:
            if len(peers) >= 8 and abs(row.enrollment_total - median) > 5 * mad > 0:
                fields = row["lga school_name year school_type enrollment_total"]
                yield *fields, len(peers), median, mad


def gender_parity(records):
    def filter_valid(rows, columns):
        return [row for row in _drop_nulls(rows, columns) if min(row[columns]) >= 0]

    valid_rows = filter_valid(records.current, HEADCOUNT_COLUMN_GROUPS[0][1:])
    for key, group in _group_by(valid_rows, "lga year school_type").items():
        girls = _sum(group, "enrollment_female")
        boys = _sum(group, "enrollment_male")
        gender_mix_counts = Counter(
            (row.enrollment_female > 0, row.enrollment_male > 0) for row in group
        )
        men, women = (
            _sum(filter_valid(group, HEADCOUNT_COLUMN_GROUPS[1][1:]), column) or 0
            for column in HEADCOUNT_COLUMN_GROUPS[1][1:]
        )
        single_sex_counts = (
            gender_mix_counts[True, False],
            gender_mix_counts[False, True],
        )
        yield *key, girls, boys, _safe_divide(
            girls, boys
        ), *single_sex_counts, _safe_divide(women, men + women, 100)


def enrollment_growth(records):
    enrollments = defaultdict(dict)
    for row in _drop_nulls(records.current, "enrollment_total"):
        enrollments[row.lga, row.year][row.school_name] = row.enrollment_total
    for (lga, year), current in enrollments.items():
        previous = enrollments.get((lga, year - 1), {})
        totals = sum(current.values()), sum(previous.values()) if previous else None
        matched_schools = current.keys() & previous.keys()
        matched_totals = (
            sum(by_school[name] for name in matched_schools)
            for by_school in (current, previous)
        )
        yield lga, year, *totals, _pct_change(*totals), len(
            matched_schools
        ), _pct_change(*matched_totals)


def school_turnover(records):
    status_counts = defaultdict(Counter)
    for ((lga, _), history), year in itertools.product(
        _time_series_by_school(records.current).items(), YEARS[1:]
    ):
        if year - 1 in history:
            status_counts[lga, year]["continuing" if year in history else "silent"] += 1
        elif year in history:
            status_counts[lga, year][
                "appeared" if year == min(history) else "resumed"
            ] += 1
    for key, counts in status_counts.items():
        yield *key, *(
            counts[status] for status in ("continuing", "appeared", "resumed", "silent")
        )


def forward_fill_returns(records):
    for school, history in _time_series_by_school(records.current).items():
        for year in range(min(history), max(history) + 1):
            rows_to_date = [history[y] for y in sorted(history) if y <= year]
            columns = ("enrollment_total", "teachers_total", "classrooms")
            yield *school, year, year in history, *(
                [None, *_non_null_values(rows_to_date, column)][-1]
                for column in columns
            )


def forecast_enrollment(records):
    for school, history in _time_series_by_school(
        r for r in records.current if (r.enrollment_total or 0) > 0
    ).items():
        if len(history) >= 3:
            mean_year = Fraction(sum(history), len(history))
            sum_of_products = sum(
                (year - mean_year) * row.enrollment_total
                for year, row in history.items()
            )
            slope = sum_of_products / sum((year - mean_year) ** 2 for year in history)
            mean_enrollment = Fraction(
                _sum(history.values(), "enrollment_total"), len(history)
            )
            yield *school, len(history), float(slope), float(
                max(mean_enrollment + slope * (2025 - mean_year), 0)
            )


def teacher_demand(records):
    forecasts = {row[:2]: round(row[-1]) for row in forecast_enrollment(records)}
    eligible_rows = [
        row
        for row in _drop_nulls(records.current, "enrollment_total teachers_total")
        if row["year ownership"] == (2024, "Public")
        and row.enrollment_total > 0
        and row.teachers_total >= 0
    ]
    for (lga,), group in _group_by(eligible_rows, "lga").items():
        projections = [
            forecasts.get(row["lga school_name"], row.enrollment_total) for row in group
        ]
        teachers = _sum(group, "teachers_total")
        required = sum(math.ceil(enrollment / 25) for enrollment in projections)
        pupils = _sum(group, "enrollment_total")
        yield lga, pupils, sum(projections), teachers, required, max(
            required - teachers, 0
        )


def profile_columns(records):
    for domain, rows in records.raw.items():
        for column in vars(rows[0]):
            values = _non_null_values(rows, column)
            stats = min(values), max(values), None, None
            if isinstance(values[0], str):
                stats = (
                    None,
                    None,
                    max(map(len, values)),
                    sum(v != v.strip() for v in values),
                )
            counts = len(rows), len(rows) - len(values), len(set(values))
            yield f"{domain}_raw", column, *counts, *stats


def check_totals(records):
    rules = [
        (records.returns, "school_name", names) for names in HEADCOUNT_COLUMN_GROUPS
    ]
    revenue_columns = ["total_revenue", "igr_collected", "federal_allocation"]
    rules.append((records.revenue, "month", revenue_columns))
    for rows, key_column, names in rules:
        for row in _drop_nulls(rows, names):
            total, *parts = row[names]
            if total != sum(parts):
                yield names[0], *row[f"lga {key_column} year"], total, sum(
                    parts
                ), total - sum(parts)


def find_duplicate_files(records):
    first_file_by_content = {}
    for (file_name,), group in sorted(
        _group_by(records.raw["education"], "source_file").items()
    ):
        content = frozenset(row.values()[:-1] for row in group)
        if first_file_by_content.setdefault(content, file_name) != file_name:
            yield file_name, first_file_by_content[content], len(content)


def find_ambiguous_school_names(records):
    for (name,), group in _group_by(records.returns, "school_name").items():
        school_count = len(_group_by(group, "school_type ownership lga"))
        loaded_rows = [row for row in group if row.year == 2024]
        if school_count > 1:
            overcount = (school_count - 1) * (
                _sum(loaded_rows, "enrollment_total") or 0
            )
            lga_count = len(_group_by(group, "lga"))
            yield name, school_count, lga_count, len(loaded_rows), len(
                loaded_rows
            ) * school_count, overcount


def join_fanout_audit(records):
    domains = [
        _group_by(_drop_nulls(rows, "lga"), "lga") for rows in records.raw.values()
    ]
    for key in set().union(*domains):
        counts = [len(rows_by_lga[key]) for rows_by_lga in domains]
        joined_count = math.prod(counts)
        students = _sum(domains[0][key], "enrollment_total") or 0
        yield *key, *counts, joined_count, joined_count == 0, students, students * math.prod(
            counts[1:]
        )


def source_file_quality(records):
    def flag_violations(row):
        return (
            not _has_valid_key(_clean_row(row)),
            _clean_row(row).values()[:4] != row.values()[:4],
            None in row[COUNT_COLUMNS],
            any((count or 0) < 0 for count in row[COUNT_COLUMNS]),
            any(
                None not in (n := row[names]) and n[0] != n[1] + n[2]
                for names in HEADCOUNT_COLUMN_GROUPS
            ),
        )

    for (file_name,), group in _group_by(
        records.raw["education"], "source_file"
    ).items():
        row_flags = list(map(flag_violations, _deduplicate(group)))
        valid_pct = 100 * sum(not any(flags) for flags in row_flags) / len(row_flags)
        yield file_name, len(row_flags), len(group) - len(row_flags), *map(
            sum, zip(*row_flags)
        ), valid_pct


def dashboard_cube(records):
    cells = defaultdict(list)
    for group in _group_by(records.returns, "school_name").values():
        schools = _group_by(group, "school_type ownership lga")
        loaded_rows = _group_by(group, "year")[2024,]
        for row, school, grouping_id in itertools.product(
            loaded_rows, schools, range(8)
        ):
            dimensions = zip((row.lga, *school[:2]), (4, 2, 1))
            cell_key = (
                None if grouping_id & bit else value for value, bit in dimensions
            )
            cells[(grouping_id, *cell_key)].append(row)
    for key, group in cells.items():
        students = _sum(group, "enrollment_total") or 0
        yield *key, len(group), students, _mean(group, "ratio"), _mean(
            group, "girls_pct"
        )


def correction_impact(records):
    existing = _group_by(records.current, "lga year")
    for key, corrections in _group_by(records.corrections, "lga year").items():
        merged = {row.school_name: row for row in existing[key] + corrections}.values()
        insert_count = len(merged) - len(existing[key])
        pairs = itertools.product(
            ("enrollment_total", "teachers_total"), (existing[key], merged)
        )
        sums = (_sum(rows, column) or 0 for column, rows in pairs)
        yield *key, len(corrections) - insert_count, insert_count, *sums


def impute_school_returns(records):
    for row in records.current:
        imputed = {}
        for names in HEADCOUNT_COLUMN_GROUPS:
            known = [count for count in row[names] if count is not None]
            if len(known) == 2 and min(known) >= 0:
                null_index = row[names].index(None)
                imputed[names[null_index]] = (
                    known[0] - known[1] if null_index else sum(known)
                )
        imputed = {name: count for name, count in imputed.items() if count >= 0}
        yield *_clean_row(row.but(**imputed)).values(), len(imputed)


def enrollment_columns(records):
    return (
        row["year lga school_name enrollment_total"] for row in records.raw["education"]
    )


def facilities_in_warehouse_terms(records):
    return (row.values() for row in records.raw["health"])


def classroom_load(records):
    for row in records.raw["education"]:
        headcounts = row["enrollment_total teachers_total"]
        yield *row.values(), *(
            _safe_divide(count, row.classrooms) for count in headcounts
        )


def period_revenue(records):
    return (
        (*row.values()[:-1], "2024-01")
        for row in records.revenue
        if row.index == 12 * 2024
    )


def independent_facilities(records):
    allowed = set(itertools.product(("Hospital", "Clinic"), ("Private", "Mission")))
    return (
        row.values()
        for row in records.facilities
        if row["facility_type ownership"] in allowed
    )


def quarterly_revenue(records):
    valid_rows = (row for row in records.revenue if row.month in MONTH_NUMBERS)
    rows_with_quarter = (
        row.but(quarter=math.ceil(MONTH_NUMBERS[row.month] / 3)) for row in valid_rows
    )
    for key, group in _group_by(rows_with_quarter, "lga year quarter").items():
        yield *key, _sum(group, "total_revenue")


def reporting_lgas(records):
    return _group_by(records.returns, "lga")


def facility_list(records):
    return _group_by(records.facilities, "facility_name facility_type ownership lga")


def dim_facility(records):
    members = sorted(facility_list(records), key=_nulls_last)
    return ((key, *member) for key, member in enumerate(members, 1))


def staged_return_count(records):
    yield (len(records.returns),)


def total_enrollment(records):
    yield (_sum(records.returns, "enrollment_total"),)


def overall_mean_ratio(records):
    yield (_mean(records.returns, "ratio"),)


def mean_ratio_by_type(records):
    rows_by_type = _group_by(_drop_nulls(records.returns, "school_type"), "school_type")
    return sorted((*key, _mean(group, "ratio")) for key, group in rows_by_type.items())


def nurses_per_doctor(records):
    for (lga,), group in _group_by(records.facilities, "lga").items():
        ratios = [
            Fraction(*row["nurses doctors"])
            for row in _drop_nulls(group, "nurses")
            if row.doctors
        ]
        mean = statistics.mean(ratios or [0])
        tenths = math.floor(10 * abs(mean) + Fraction(1, 2))
        yield lga, math.copysign(tenths / 10, mean) if ratios else None


def school_type_counts(records):
    counts = Counter(_non_null_values(records.returns, "school_type"))
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def yearly_revenue(records):
    groups = _group_by(records.revenue, "lga year")
    totals = ((*key, _sum(group, "total_revenue")) for key, group in groups.items())
    return sorted(totals, key=_nulls_last)


def sort_revenue_ascending(records):
    return sorted(yearly_revenue(records), key=lambda row: _nulls_last(row[2:]))


def sort_revenue_descending(records):
    return sorted(
        yearly_revenue(records), key=lambda row: _nulls_last(row[2:]), reverse=True
    )


def top_revenues(records):
    return sort_revenue_descending(records)[:5]


def _nulls_last(row):
    return [(value is None, value) for value in row]
