"""Cleaning functions for manually entered text.

Most values are already clean, and checking is much cheaper than cleaning. Each rule therefore has
a fast path that returns clean values unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    initcap,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    try_divide,
    url_decode,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASE_PATTERN = r"\A\P{L}*+(?:\p{Lu}\p{Ll}*+(?:\P{L}++|\z))*+\z"


def strip_text(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` only removes spaces."""
    text = _to_column(text)
    return when(_has_visible_ascii_ends(text), text).otherwise(_trim_whitespace(text))


def title_case(text: Column) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest."""
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        _apply_title_case(text)
    )


def normalise_name(text: Column | str, usual: Sequence[str] = ()) -> Column:
    """Strip and title-case an area or month name for comparison.

    For a low-cardinality column, pass its normalised names as ``usual`` for a cheaper fast path.
    """
    text = _to_column(text)
    is_normalised = (
        text.isin(*usual)
        if usual
        else _has_visible_ascii_ends(text) & text.rlike(_TITLE_CASE_PATTERN)
    )
    return when(is_normalised, text).otherwise(
        _apply_title_case(_trim_whitespace(text))
    )


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    text = _to_column(text)
    return (text.between("!", "~") | (_trim_whitespace(text) != "")).eqNullSafe(True)


def fits_width(text: Column | str, max_length: int) -> Column:
    """Check whether the text is non-null and has at most ``max_length`` characters."""
    return coalesce(length(text) <= max_length, lit(False))


def percent_decode(text: Column | str) -> Column:
    """Decode percent escapes such as ``%20`` in a file path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return f"`{name.replace('`', '``')}`"


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def extract_trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text, padded with a space on each side."""
    padded = concat(lit(" "), text, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))


def trigram_similarity(left: Column, right: Column) -> Column:
    """Return the overlap coefficient, from 0 to 1, of the two texts' trigram sets."""
    left_trigrams = extract_trigrams(left)
    right_trigrams = extract_trigrams(right)
    overlap = array_size(array_intersect(left_trigrams, right_trigrams))
    min_size = least(array_size(left_trigrams), array_size(right_trigrams))
    return coalesce(try_divide(overlap, min_size), lit(0.0))


def trigram_sketch(text: Column) -> Column:
    """Return the trigram ``count`` and ``bits``, a 64-bit mask where each trigram sets one bit."""

    def add_trigram(acc: Column, trigram: Column) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(trigram), lit(64))
        )
        bits = acc["bits"].bitwiseOR(bit)
        return struct((acc["count"] + 1).alias("count"), bits.alias("bits"))

    initial = struct(lit(0).alias("count"), lit(0).cast("long").alias("bits"))
    return aggregate(extract_trigrams(text), initial, add_trigram)


def trigram_similarity_upper_bound(left: Column, right: Column) -> Column:
    """Compute a cheap upper bound on ``trigram_similarity`` from two ``trigram_sketch`` values.

    A bit set in only one sketch implies at least one trigram that is missing from the other text.
    """
    shared_bits = bit_count(left["bits"].bitwiseAND(right["bits"]))
    max_overlap = least(
        *(s["count"] - bit_count(s["bits"]) + shared_bits for s in (left, right))
    )
    return coalesce(
        try_divide(max_overlap, least(left["count"], right["count"])), lit(0.0)
    )


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the text starts and ends with visible ASCII, and so needs no trimming."""
    return text.between("!", "~") & substring(text.cast("binary"), -1, 1).between(
        b"!", b"~"
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _apply_title_case(text: Column) -> Column:
    """Title-case with a temporary space before each word, as ``initcap`` splits only on spaces."""
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")
