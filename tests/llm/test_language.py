"""Tests for language identification, based on its accuracy on unseen texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from starhouse.llm.language import (
    filter_identified_documents,
    predict_language,
    train_language_model,
)
from starhouse.llm.queries import document_languages, is_held_out, read_table
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_EXAMPLES = [
    (generate_text(lang, 40, n), lang) for lang in SYLLABLES for n in range(30)
]
INVALID_EXAMPLES = [(None, "en"), ("123", "xx"), ("no label", None)]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        make_df(
            spark,
            TRAINING_EXAMPLES + INVALID_EXAMPLES + TRAINING_EXAMPLES[:1] * 50,
            LABELLED_SCHEMA,
        )
    )
    return train_language_model(train_df, sample_per_language=20)


def predict_languages(spark, model, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return [
        tuple(row[0])
        for row in collect_tuples(df.select(predict_language(col("text"), model)))
    ]


def test_each_language_family_has_its_own_classifier(model):
    assert model.families.classes == ("germanic", "romance", "ja")
    assert [classifier.classes for classifier in model.languages] == [
        ("de", "en"),
        ("es", "fr"),
        ("ja",),
    ]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 1, 1, 0]


def test_identifies_short_uppercase_unseen_texts(spark, model):
    examples = [
        (generate_text(lang, 6, f"new{n}").upper(), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]

    predictions = predict_languages(spark, model, [text for text, _ in examples])

    assert (
        np.mean(
            [
                lang == predicted
                for (_, lang), (predicted, _) in zip(examples, predictions)
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_french = generate_text("en", 30_000, 0) + generate_text("fr", 300_000, 0)
    *undetermined, long_prediction = predict_languages(
        spark, model, [None, "", " 12 ?\N{SCHOOL}", mostly_french]
    )
    assert undetermined == [("und", 0.0)] * 3 and long_prediction[0] == "fr"


@pytest.mark.usefixtures("as_if_large")
def test_training_is_independent_of_partitioning(spark, model):
    train_df = make_df(
        spark, (TRAINING_EXAMPLES + TRAINING_EXAMPLES[:1] * 50)[::-1], LABELLED_SCHEMA
    ).repartition(5)
    retrained = train_language_model(train_df, sample_per_language=20)
    assert np.array_equal(retrained.families.weights, model.families.weights)


@pytest.mark.parametrize(
    ("rows", "guess"),
    [([], "und"), (INVALID_EXAMPLES, "und"), (TRAINING_EXAMPLES[:1], "en")],
)
def test_trains_on_zero_or_one_language(spark, rows, guess):
    model = train_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["word"])[0][0] == guess
    filtered_df = filter_identified_documents(
        make_text_df(spark, [(1, "word"), (2, "")]), model
    )
    assert collect_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_filter_keeps_full_rows_in_requested_languages(spark, model):
    french = (None, generate_text("fr", 30, 99))
    german = (2, generate_text("de", 30, 99))
    docs_df = make_text_df(
        spark,
        [french, french, german, (3, None), (4, "12"), (5, "привет как дела " * 9)],
    )

    assert collect_multiset(
        filter_identified_documents(docs_df, model)
    ) == collect_multiset(make_text_df(spark, [french, french, german]))
    assert collect_multiset(
        filter_identified_documents(docs_df, model, ["de"])
    ) == collect_multiset(make_text_df(spark, [german]))
    assert filter_identified_documents(docs_df.limit(0), model).collect() == []


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_table(spark, sample_dir)
    corrupted_columns = {
        "lang": when(is_held_out(), "xx").otherwise(docs_df.lang),
        "source": lit("x"),
    }
    docs_df.withColumns(corrupted_columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = document_languages(spark, sample_dir)

    held_out = result_df.join(docs_df, "doc_id").filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert collect_multiset(
        document_languages(spark, str(tmp_path))
    ) == collect_multiset(result_df)
