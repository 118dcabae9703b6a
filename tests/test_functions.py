"""Tests for column expressions, using Python's string and numeric semantics as the reference."""

from __future__ import annotations

import itertools
import random
import sys
from datetime import date, datetime, timezone
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from starhouse.functions import means, numbers, periods, text
from starhouse.functions.periods import Period
from tests.helpers import make_df, collect_tuples


def evaluate_expression(spark, rows, schema, expression):
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def apply_to_texts(spark, texts, column_fn):
    return evaluate_expression(
        spark, [(t,) for t in texts], "t string", column_fn(col("t"))
    )


def test_whitespace_constant_matches_python_isspace():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert text.WHITE_SPACE == "".join(c for c in all_chars if c.isspace())


def test_strip_text_trims_padding_but_keeps_inner_and_zero_width_chars(spark):
    texts = [f"{c}{c}a{c}é{c}" for c in text.WHITE_SPACE + "\N{ZERO WIDTH SPACE}à"]
    texts += ["", text.WHITE_SPACE]
    assert apply_to_texts(spark, [*texts, None], text.strip_text) == [
        *map(str.strip, texts),
        None,
    ]


def test_strip_text_trims_each_end_independently(spark):
    boundary_chars = ["", "a", "~", "!", "à", "\x7f", "\x00", *text.WHITE_SPACE]
    texts = [
        first + middle + last
        for first in boundary_chars
        for middle in ("", "b")
        for last in boundary_chars
    ]
    assert apply_to_texts(spark, texts, text.strip_text) == [t.strip() for t in texts]
    expected_has_text = [bool(t.strip()) for t in texts]
    assert apply_to_texts(spark, [*texts, None], text.has_text) == [
        *expected_has_text,
        False,
    ]


def test_title_case_matches_python_on_all_short_strings(spark):
    alphabet = "aZéÑ2 -'_\n\N{COMBINING ACUTE ACCENT}\N{SCHOOL}"
    texts = [
        "".join(t) for n in range(5) for t in itertools.product(alphabet, repeat=n)
    ]
    texts += ["2nd ka'lo-WEST", "STRAßE ßa", "ΟΔΟΣ ΣΑΣ", "ǆungla", "wọdo jụpu"]
    texts.append("see LETTER " * 2000)
    assert apply_to_texts(spark, [*texts, None], text.title_case) == [
        *map(str.title, texts),
        None,
    ]


@pytest.mark.parametrize("usual", [(), ("Za", "Z")])
def test_normalise_name_matches_python_strip_and_title(spark, usual):
    texts = [
        "".join(t)
        for n in range(5)
        for t in itertools.product("aZéÑ2 \t\xa0", repeat=n)
    ]
    actual = apply_to_texts(
        spark, [*texts, None], lambda t: text.normalise_name(t, usual)
    )
    assert actual == [*(t.strip().title() for t in texts), None]


def test_fits_width_counts_characters_not_bytes(spark):
    texts = ["\N{SCHOOL}" * 3, "éééé", "", None]
    assert apply_to_texts(spark, texts, lambda t: text.fits_width(t, 3)) == [
        True,
        False,
        True,
        False,
    ]


def test_indicators_rounded_to_two_decimals_match_numpy(spark):
    pairs = list(itertools.product(range(-20, 420), [0, 1, 3, 8, 40, 200, -8]))
    numerators, denominators = np.array([(a, b or 1) for a, b in pairs]).T
    a, b = col("a"), col("b")
    rounded_cols = (
        numbers.round_half_even(f(a, b), 2) for f in (numbers.ratio, numbers.percentage)
    )

    actual = np.array(
        evaluate_expression(spark, pairs, "a long, b long", array(*rounded_cols))
    )

    assert actual[:, 0].tolist() == np.round(numerators / denominators, 2).tolist()
    assert (
        actual[:, 1].tolist() == np.round(numerators / denominators * 100, 2).tolist()
    )


def test_division_helpers_handle_zero_negative_and_null_denominators(spark):
    a, b = col("a"), col("b")
    df = make_df(spark, [(300, 0), (300, -3), (300, None)], "a long, b long")
    result_df = df.select(
        numbers.ratio(a, b), a / numbers.null_if_zero(b), numbers.safe_divide(a, b)
    )
    assert collect_tuples(result_df) == [
        (300.0, None, None),
        (-100.0, -100.0, None),
        (None, None, None),
    ]


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(spark):
    values = [(81 / 4,), (-81 / 4,), (403 / 20,), (20.25 - 1e-14,), (20.2499,)]
    actual = evaluate_expression(
        spark, values, "v double", numbers.round_half_up(col("v"), 1)
    )
    assert actual == [20.3, -20.3, 20.2, 20.3, 20.2]


def test_format_percent_uses_one_decimal_place(spark):
    values = [(48.0,), (50.25,), (0.04,), (12345.67,), (None,)]
    actual = evaluate_expression(
        spark, values, "v double", numbers.format_percent(col("v"))
    )
    assert actual == ["48.0%", "50.2%", "0.0%", "12345.7%", None]


def test_ceil_divide_preserves_integer_precision(spark):
    max_long = 2**63 - 1
    numerators = [(1,), (25,), (26,), (max_long,)]
    actual = evaluate_expression(
        spark, numerators, "n long", numbers.ceil_divide(col("n"), 25)
    )
    assert actual == [1, 1, 2, -(-max_long // 25)]


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounded_means_match_exact_fractions(spark, digits):
    cases = list(itertools.product(range(-450, 450), [1, 2, 3, 4]))
    cases += [(2005 * 10**12 + offset, 10**12) for offset in (-1, 0, 1)]
    total = col("total").cast("decimal(38,0)")
    mean = means.rounded_mean_of_hundredths(total, col("n"), digits)

    actual = evaluate_expression(spark, [*cases, (0, 0)], "total long, n long", mean)

    assert actual == [
        *(float(round(Fraction(t, 100 * n), digits)) for t, n in cases),
        None,
    ]


def test_period_label_requires_full_month_name_and_four_digit_year(spark):
    cases = [
        (2024, "March"),
        (1000, "December"),
        (2024, "Jan"),
        (24, "May"),
        (20244, "May"),
    ]
    label = periods.year_month(col("year"), periods.month_number(col("month")))
    actual = evaluate_expression(
        spark, [*cases, (None, "May"), (2024, None)], "year long, month string", label
    )
    assert actual == ["2024-03", "1000-12", None, None, None, None, None]


def test_month_arithmetic_crosses_year_boundary(spark):
    def next_month(label):
        return periods.month_label(periods.month_index(label) + 1)

    assert apply_to_texts(spark, ["2023-12", "2024-09"], next_month) == [
        "2024-01",
        "2024-10",
    ]


def test_timestamps_convert_to_utc_dates(spark):
    timestamps = [
        datetime(2025, 5, 1, 23, 59, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    rows = [(timestamp.replace(tzinfo=timezone.utc),) for timestamp in timestamps]
    actual = evaluate_expression(spark, rows, "at timestamp", periods.to_utc_date("at"))
    assert actual == [date(2025, 5, 1), date(1969, 12, 31)]


def test_period_exposes_label_month_name_key_and_next_period():
    period = Period.parse("2024-02")
    assert (period.label, period.month_name, period.key) == (
        "2024-02",
        "February",
        202402,
    )
    assert (period.following, Period(2024, 12).following) == (
        Period(2024, 3),
        Period(2025, 1),
    )


@pytest.mark.parametrize(
    "label", ["2024-13", "2024-00", "0999-01", "2024-1", "January"]
)
def test_period_parse_rejects_malformed_labels(label):
    with pytest.raises(ValueError):
        Period.parse(label)
