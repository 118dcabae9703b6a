"""Tests for PII pseudonymisation. All addresses, numbers, dates and secrets are synthetic."""

from __future__ import annotations

import datetime
import ipaddress
import itertools
import re

import pytest
from pyspark.sql.functions import col, lit

from starhouse.llm.pseudonyms import permute, pseudonymise, pseudonymise_text
from starhouse.llm.queries import SECRET_CONFIG_KEY, pseudonymised_documents, read_table
from tests.helpers import collect_multiset, get_executed_plan, make_df, collect_tuples
from tests.llm.corpus import make_edge_case_texts, make_text_df

SECRET = "made up"
PII_SAMPLES = {
    "Jo.Doe+7@mail3.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (208) 555-0177": "phone",
    "4111111111111111": "card",
    "+44 20 7946 0958": "phone",
    "5555555555554444": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "192.0.2.44": "ip",
    "1984-02-29": "date",
    "31.12.2099": "date",
    "01/31/1900": "date",
}
NON_PII_TEXT = (
    "4111111111111112, 1700000000004, 999.1.1.1, 1.2.3.4.5, 01.2.3.4, 2023-02-29, 1899-12-31,"
    " 13/13/2020, 666-12-3456, 123-00-4567, GB83 WEST 1234 5698 7654 32, version 2.0.1, a@b,"
    " ab4111111111111111, 0.4111111111111111, +3.14159265, 12:30, 1,234,567"
)


def pseudonymise_texts(spark, texts, secret=SECRET, **options):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [
        row[0]
        for row in collect_tuples(
            df.select(pseudonymise_text(col("text"), secret, **options))
        )
    ]


def get_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def digits(text):
    return re.sub("[^0-9]", "", text)


def is_valid(kind, text):
    if kind == "card":
        luhn_terms = (
            int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(text)))
        )
        return sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    if kind == "iban":
        return (
            int("".join(str(int(c, 36)) for c in text[4:] + text[:4] if c != " ")) % 97
            == 1
        )
    if kind == "date":
        formats = {
            "9999-99-99": "%Y-%m-%d",
            "99.99.9999": "%d.%m.%Y",
            "99/99/9999": "%m/%d/%Y",
        }
        return (
            1900
            <= datetime.datetime.strptime(text, formats[get_format_mask(text)]).year
            <= 2099
        )
    return kind != "ip" or bool(ipaddress.IPv4Address(text))


def test_pseudonyms_are_valid_format_preserving_and_context_independent(spark):
    *individual, combined = pseudonymise_texts(
        spark, [*PII_SAMPLES, f"({' '.join(PII_SAMPLES)})."]
    )

    for (value, kind), (pseudonym, kinds) in zip(PII_SAMPLES.items(), individual):
        assert kinds == [kind]
        assert (
            pseudonym != value
            and get_format_mask(pseudonym) == get_format_mask(value)
            and is_valid(kind, pseudonym)
        )
    assert combined.text == f"({' '.join(row.text for row in individual)})."
    assert pseudonymise_texts(spark, [combined.text])[0].kinds == list(
        PII_SAMPLES.values()
    )


def test_non_pii_lookalikes_are_unchanged(spark):
    assert tuple(pseudonymise_texts(spark, [NON_PII_TEXT])[0]) == (NON_PII_TEXT, [])


def test_pseudonyms_are_consistent_across_formats(spark):
    variants = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "208-555-0177",
        "+12085550177",
    ]
    variants += ["jo@example.com", "JO@EXAMPLE.COM", "2020-03-01T10:00", "01.03.2020"]

    pseudonyms = (row.text for row in pseudonymise_texts(spark, variants))
    card, dashed_card, phone, intl_phone, email, upper_email, iso_date, dotted_date = (
        pseudonyms
    )

    assert (
        card == digits(dashed_card)
        and f"+1{digits(phone)}" == intl_phone
        and email.upper() == upper_email
    )
    assert iso_date == "-".join(dotted_date.split(".")[::-1]) + "T10:00"


def test_slash_date_falls_back_to_day_first_when_month_first_is_invalid(spark):
    slash_date, dotted_date = (
        row.text for row in pseudonymise_texts(spark, ["25/12/1990", "25.12.1990"])
    )
    assert slash_date == dotted_date.replace(".", "/") != "25/12/1990"


def test_output_depends_on_secret_and_selected_kinds(spark):
    text = "192.0.2.44 4111111111111111"
    result_a, result_b = (
        pseudonymise_texts(spark, [text], secret, kinds=["card"])[0].text
        for secret in "ab"
    )
    assert len({text, result_a, result_b}) == 3 and result_a.startswith("192.0.2.44 ")
    with pytest.raises(ValueError):
        pseudonymise_text(col("text"), SECRET, ["shoe size"])


@pytest.mark.parametrize("radices", [[7], [10, 10, 10], [17, 26], [2, 3, 5, 7, 2]])
def test_permute_is_bijective(spark, radices):
    domain = [list(value) for value in itertools.product(*map(range, radices))]
    df = make_df(spark, [(value,) for value in domain], "digits array<int>")

    permuted = [
        row[0]
        for row in collect_tuples(
            df.select(permute(df.digits, lit(radices), lit("key")))
        )
    ]

    assert sorted(permuted) == domain
    assert len(radices) == 1 or sum(a == b for a, b in zip(permuted, domain)) < 8


def test_distinct_values_get_distinct_pseudonyms(spark):
    values = [f"{area:03d}-01-0001" for area in range(1, 900) if area != 666]
    values += [
        str(datetime.date(2020, 1, 1) + datetime.timedelta(n)) for n in range(1000)
    ]

    pseudonyms = [row.text for row in pseudonymise_texts(spark, values)]

    assert len(set(pseudonyms)) == len(values)
    assert all(len(row.kinds) == 1 for row in pseudonymise_texts(spark, pseudonyms))


@pytest.mark.parametrize("rows", [make_edge_case_texts(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = make_text_df(spark, rows)
    assert collect_multiset(pseudonymise(docs_df, SECRET)) == collect_multiset(docs_df)


def test_detects_pii_at_end_of_very_long_text(spark):
    long_prefix = "a.b-" * 50_000 + "@ " + "1" * 200_000 + " " + "1 " * 50_000
    (result,) = pseudonymise_texts(spark, [long_prefix + "and 192.0.2.44"])
    assert result.kinds == ["ip"] and result.text.startswith(long_prefix)


def test_job_replaces_all_emails_without_python_udfs_or_shuffles(
    spark, sample_dir, configure
):
    with pytest.warns(UserWarning, match=SECRET_CONFIG_KEY):
        pseudonymised_documents(spark, sample_dir)
    configure({SECRET_CONFIG_KEY: SECRET})
    result_df = pseudonymised_documents(spark, sample_dir)

    emails_before, emails_after = (
        set(re.findall(r"\S+@\S+", " ".join(row.text or "" for row in df.collect())))
        for df in (read_table(spark, sample_dir), result_df)
    )

    assert (
        len(emails_before) == len(emails_after) > 0 and not emails_before & emails_after
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
