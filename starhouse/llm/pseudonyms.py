"""Format-preserving pseudonymisation of PII using only native Spark expressions.

Each value that matches a format and passes validation is encoded as an array of mixed-radix digits,
such that every possible array represents a valid value. A keyed Feistel network permutes the array,
and the result is written back in the value's original layout. The mapping is therefore
deterministic across documents and runs, has no collisions, and needs no lookup table to be built
or shuffled.

This is pseudonymisation, not anonymisation: anyone with the secret can reverse it. The key derived
from the secret appears in query plans, so protect event logs as carefully as the secret itself.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

FEISTEL_PASSES = 10

_DIGIT = "[0-9]"
_ALPHANUMERIC = "[0-9A-Za-z]"
# Do not match numbers inside a word or a longer dotted number.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z])(?!\.[0-9])"

_FIRST_DAY = datetime.date(1900, 1, 1)
# The product of these radices is the number of days from 1900 to 2099.
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """Rules to match and validate one PII format and convert its values to and from digits.

    Formats with the same ``kind`` share a permutation, so a value maps consistently across layouts.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], tuple[Column, Column]]
    write: Callable[[Column, Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = _DIGIT) -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    gaps = split(value, pattern)
    parts = replacements.cast("array<string>")
    return array_join(
        zip_with(gaps, parts, lambda gap, part: concat_ws("", gap, part)), ""
    )


def _with_decimal_radices(digits: Column) -> tuple[Column, Column]:
    return digits, array_repeat(lit(10), size(digits))


def _read_alphanumerics(text: Column) -> tuple[Column, Column]:
    """Encode digits in radix 10 and ASCII letters in radix 26, ignoring case."""
    codes = transform(
        _extract_matches(text, _ALPHANUMERIC),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return (
        transform(codes, lambda code: when(code < 10, code).otherwise(code - 10)),
        transform(codes, lambda code: when(code < 10, 10).otherwise(26)),
    )


def _write_alphanumerics(text: Column, digits: Column) -> Column:
    def digit_to_char(original_char: Column, digit: Column) -> Column:
        base_code = (
            when(original_char <= "9", ord("0"))
            .when(original_char <= "Z", ord("A"))
            .otherwise(ord("a"))
        )
        return F.char(base_code + digit)

    return _replace_matches(
        text,
        _ALPHANUMERIC,
        zip_with(_extract_matches(text, _ALPHANUMERIC), digits, digit_to_char),
    )


def _email_format() -> PiiFormat:
    """Build the email format, which preserves the top-level domain and non-ASCII letters."""

    def strip_tld(value: Column) -> Column:
        return regexp_extract(value, r"^.*\.", 0)

    return PiiFormat(
        "email",
        r"[\p{L}0-9_][\p{L}0-9_.%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,20}[A-Za-z]{2,63}+",
        lambda value: ~value.contains("..") & strip_tld(value).rlike(_ALPHANUMERIC),
        lambda value: _read_alphanumerics(strip_tld(value)),
        lambda value, digits: concat(
            _write_alphanumerics(strip_tld(value), digits),
            substring_index(value, ".", -1),
        ),
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves the country code and recomputes the check digits."""

    def modulo_97(*parts: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

        return aggregate(
            _extract_matches(concat(*parts), _ALPHANUMERIC), lit(0), update_remainder
        )

    def extract_account(value: Column) -> Column:
        return substr(value, lit(5))

    def write(value: Column, digits: Column) -> Column:
        country = substring(value, 1, 2)
        new_account = _write_alphanumerics(extract_account(value), digits)
        check_digits = 98 - modulo_97(new_account, country, lit("00"))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), new_account)

    grouped_pattern = "(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?"
    return PiiFormat(
        "iban",
        rf"{_LEFT_BOUNDARY}[A-Z]{{2}}[0-9]{{2}}(?:[0-9A-Z]{{11,30}}|{grouped_pattern}){_RIGHT_BOUNDARY}",
        lambda value: modulo_97(extract_account(value), substring(value, 1, 4)) == 1,
        lambda value: _read_alphanumerics(extract_account(value)),
        write,
    )


def _card_format() -> PiiFormat:
    """Build the card format, which keeps the first (network) digit and recomputes the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return when(index % 2 == 0, doubled).otherwise(digit)

        total = aggregate(
            transform(reverse(payload), luhn_term), lit(0), lambda acc, x: acc + x
        )
        return concat(payload, array(pmod(-total, lit(10))))

    def extract_middle_digits(value: Column) -> Column:
        return F.slice(_extract_numbers(value), 2, size(_extract_numbers(value)) - 2)

    def write(value: Column, digits: Column) -> Column:
        return _replace_matches(
            value,
            _DIGIT,
            append_check_digit(concat(F.slice(_extract_numbers(value), 1, 1), digits)),
        )

    layouts = "[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}"
    return PiiFormat(
        "card",
        f"{_LEFT_BOUNDARY}[2-6][0-9]{{3}}(?:{layouts}){_RIGHT_BOUNDARY}",
        lambda value: write(value, extract_middle_digits(value)) == value,
        lambda value: _with_decimal_radices(extract_middle_digits(value)),
        write,
    )


def _phone_format() -> PiiFormat:
    """Build the phone format, which keeps the dialling prefix (1, 7 or two digits after a plus)."""

    def get_prefix_length(value: Column) -> Column:
        is_national = ~value.startswith("+") & (size(_extract_numbers(value)) == 10)
        return when(is_national, 0).when(value.rlike(r"^\+?[17]"), 1).otherwise(2)

    north_american = (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}"
    )
    international = r"\+[2-9](?:[ .()-]{0,2}[0-9]){7,14}"
    return PiiFormat(
        "phone",
        f"{_LEFT_BOUNDARY}(?:{north_american}|{international}){_RIGHT_BOUNDARY}",
        lambda value: ~value.rlike(r"^\+[0-9]+\.[0-9]+$"),
        lambda value: _with_decimal_radices(
            F.slice(_extract_numbers(value), get_prefix_length(value) + 1, 15)
        ),
        lambda value, digits: _replace_matches(
            value,
            _DIGIT,
            concat(
                F.slice(_extract_numbers(value), 1, get_prefix_length(value)), digits
            ),
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 1 to 899 excluding 666, with a non-zero group and serial."""

    def read(value: Column) -> tuple[Column, Column]:
        area, group, serial = (
            _extract_numbers(value, "[0-9]+")[index] for index in range(3)
        )
        digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return digits, lit([898, 99, 9999])

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return PiiFormat(
        "ssn",
        f"{_LEFT_BOUNDARY}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_RIGHT_BOUNDARY}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        read,
        write,
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def extract_octets(value: Column) -> Column:
        return _extract_numbers(value, "[0-9]+")

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def read(value: Column) -> tuple[Column, Column]:
        return (
            transform(
                extract_octets(value),
                lambda octet: octet - select_by_width(octet, 0, 10, 100),
            ),
            transform(
                extract_octets(value), lambda octet: select_by_width(octet, 10, 90, 156)
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        new_octets = zip_with(
            extract_octets(value),
            digits,
            lambda octet, digit: digit + select_by_width(octet, 0, 10, 100),
        )
        return _replace_matches(value, "[0-9]+", new_octets)

    return PiiFormat(
        "ip",
        rf"{_LEFT_BOUNDARY}[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}{_RIGHT_BOUNDARY}",
        lambda value: (array_max(extract_octets(value)) <= 255)
        & ~value.rlike(r"\b0[0-9]"),
        read,
        write,
    )


def _date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099, with a ``field_order`` such as ``ymd``."""

    def to_day_offset(value: Column) -> Column:
        year_month_day = (
            _extract_matches(value, "[0-9]+")[field_order.index(field)]
            for field in "ymd"
        )
        return datediff(
            concat_ws("-", *year_month_day).try_cast("date"), lit(_FIRST_DAY)
        )

    def read(value: Column) -> tuple[Column, Column]:
        offset = to_day_offset(value)
        low_radix = _DAY_RADICES[1]
        return array(floor(offset / low_radix).cast("int"), offset % low_radix), lit(
            list(_DAY_RADICES)
        )

    def write(value: Column, digits: Column) -> Column:
        new_date = date_add(lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1])
        parts = split(new_date.cast("string"), "-")
        return _replace_matches(
            value,
            "[0-9]+",
            array(*(parts["ymd".index(field)] for field in field_order)),
        )

    return PiiFormat(
        "date",
        f"{_LEFT_BOUNDARY}{pattern}(?:{_RIGHT_BOUNDARY}|(?=T[0-9]{{2}}:))",
        lambda value: to_day_offset(value).between(
            0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1
        ),
        read,
        write,
    )


# Ordered by precedence: if several formats match, the first that validates the value is used.
FORMATS = (
    _email_format(),
    _iban_format(),
    _phone_format(),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    _date_format("[0-9]{4}-[0-9]{2}-[0-9]{2}", "ymd"),
    _date_format(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "dmy"),
    _date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", "mdy"),
    _date_format("[0-9]{2}/[0-9]{2}/[0-9]{4}", "dmy"),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))


def pseudonymise_text(
    text: Column, secret: str, kinds: Sequence[str] = KINDS
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` replaced, in match order.

    Only valid values of the given ``kinds`` are replaced, and the text length is preserved. Long
    texts are not truncated. Null input yields a null text and empty ``kinds``. As with any
    permutation, a value may map to itself, with probability 1/N for a layout with N possible values.
    """
    if not secret or not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"Give a secret, and kinds from {', '.join(KINDS)}.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
    patterns = dict.fromkeys(fmt.pattern for fmt in formats)
    combined_pattern = rf"(?<![0-9A-Za-z])(?:{'|'.join(patterns)})"

    def build_result(replacements: Column) -> Column:
        return struct(
            _replace_matches(text, combined_pattern, replacements["text"]).alias(
                "text"
            ),
            array_compact(replacements["kind"]).alias("kinds"),
        )

    replacements = transform(
        _extract_matches(text, combined_pattern),
        lambda value: _pseudonymise_match(value, key, formats),
    )
    unchanged = struct(text.alias("text"), array().cast("array<string>").alias("kinds"))
    return when(text.rlike("[0-9@]"), _let(replacements, build_result)).otherwise(
        unchanged
    )


def pseudonymise(
    docs: DataFrame, secret: str, kinds: Sequence[str] = KINDS, text_col: str = "text"
) -> DataFrame:
    """Apply ``pseudonymise_text`` to ``text_col``, keeping all columns and rows, even duplicates."""
    return docs.withColumn(
        text_col, pseudonymise_text(col(text_col), secret, kinds)["text"]
    )


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed permutation over mixed-radix digit arrays using an alternating Feistel network.

    Each round adds a keyed hash of one half to each digit of the other half. Subtracting the same
    hashes in reverse order inverts the permutation.
    """
    midpoint = floor(size(digits) / 2).cast("int")

    def apply_round(state: Column, round_index: Column) -> Column:
        updates_left = round_index % 2 == 0
        other_half = F.filter(
            state, lambda _, index: (index < midpoint) != updates_left
        )

        def shift_digit(digit: Column, index: Column) -> Column:
            fields = (key, radices, round_index, index, other_half)
            message = concat_ws("|", *(field.cast("string") for field in fields))
            keyed_hash = conv(substring(sha2(message, 256), 1, 12), 16, 10).cast("long")
            shifted = ((digit + keyed_hash) % radices[index]).cast("int")
            return when((index < midpoint) == updates_left, shifted).otherwise(digit)

        return transform(state, shift_digit)

    return aggregate(lit(list(range(FEISTEL_PASSES))), digits, apply_round)


def _pseudonymise_match(
    value: Column, key: str, formats: Sequence[PiiFormat]
) -> Column:
    """Return a struct of a match's replacement ``text`` and its ``kind`` (null if invalid)."""

    def try_parse(index: int, fmt: PiiFormat) -> Column:
        digits, radices = fmt.read(value)
        fields = {"format": lit(index), "kind": lit(fmt.kind), "digits": digits}
        parsed = struct(
            *(v.alias(k) for k, v in fields.items()), radices.alias("radices")
        )
        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), parsed)
        )

    def build_replacement(parsed: Column) -> Column:
        def format_digits(digits: Column) -> Column:
            candidates = enumerate(fmt.write(value, digits) for fmt in formats)
            return coalesce(
                *(when(parsed["format"] == index, text) for index, text in candidates)
            )

        permuted = permute(
            parsed["digits"], parsed["radices"], concat(lit(key), parsed["kind"])
        )
        text = when(parsed.isNull(), value).otherwise(_let(permuted, format_digits))
        return struct(text.alias("text"), parsed["kind"].alias("kind"))

    return _let(
        coalesce(
            *(try_parse(*indexed_format) for indexed_format in enumerate(formats))
        ),
        build_replacement,
    )
