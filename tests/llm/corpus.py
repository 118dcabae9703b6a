"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tests.helpers import make_df

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th ing er wh ea ly ou sh".split(),
    "de": "sch ung ei keit tz ü ch er".split(),
    "fr": "eau oi é que ç aux è ou".split(),
    "es": "ción ñ ll ado ue os que í".split(),
    "ja": "の は を た に し て が".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key KEY_ place id size content digest row hash bucket label score ids start length shard"
    " offset language kept stratum vector segment weight pieces turns _salt"
).split()


def words(count, seed):
    """Generate ``count`` words that are unique to ``seed``."""
    return [f"w{seed}x{i}" for i in range(count)]


def generate_text(lang, num_words, seed):
    rng = random.Random(f"{lang}{seed}")
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(tokens).capitalize() + "."


def replace_random_words(original, num_replacements, seed):
    """Return a copy of the word list with ``num_replacements`` random words replaced."""
    indices = random.Random(seed).sample(range(len(original)), num_replacements)
    return [f"e{seed}x{i}" if i in indices else word for i, word in enumerate(original)]


def make_edge_case_texts():
    """Build rows with null, blank, long and duplicate texts, and null, duplicate and extreme IDs."""
    passage = " ".join(words(70, "p"))
    long_text = " ".join(words(150_000, "l"))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, passage),
        (4, passage),
        (4, "another text under the same id"),
        (None, passage),
        (None, None),
        (5, long_text),
        (6, long_text + " end"),
        (7, "ünï\N{NO-BREAK SPACE}cödé \N{SCHOOL}\x00 \x1c " + "x" * 5000),
        (-(2**63), "least id"),
        (2**63 - 1, passage.replace(" ", "\n ")),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_text_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA).repartition(3))
