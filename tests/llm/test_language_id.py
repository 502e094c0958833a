from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    assert_rows,
    assign_fold,
    create_docs_df,
    generate_text,
    read_rows,
)
from tillroll.llm.language_id import LanguageIdentifier, drop_unidentified
from tillroll.llm.queries import language_predictions
from tillroll.session import create_local_dataframe


def create_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


def predict_languages(spark, model, texts):
    return [
        tuple(row.prediction)
        for row in sorted(
            model.predict(create_docs_df(spark, enumerate(texts))).collect()
        )
    ]


@pytest.fixture(scope="module")
def training(spark):
    return create_labelled_df(
        spark,
        [(lang, generate_text(n, 100, lang)) for lang in SYLLABLES for n in range(20)]
        + [("de", "thingly")],
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageIdentifier.fit(training)


def test_predicts_language_of_held_out_documents(spark, tables):
    docs = read_rows(tables, "documents", "doc_id", "text", "lang")
    predictions = language_predictions(spark, tables).collect()
    assert Counter(
        (row.doc_id, bool(row.held_out), row.lang_pred == "und") for row in predictions
    ) == Counter(
        (doc_id, assign_fold(doc_id, 4) == 2, not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in docs
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    true_labels = {
        doc_id: lang
        for doc_id, text, lang in docs
        if lang and len(set((text or "").split())) > 10
    }
    is_correct = [
        row.lang_pred == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_known_words_take_precedence_and_unknown_words_back_off_to_characters(
    spark, model
):
    texts = ["thingly", "thinglyingly", "SCHÜSCHÜSCHÜ", "qqqçqqq", "«eaueau»—mentoi…"]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        "de",
        "en",
        "de",
        "fr",
        "fr",
    ]


def test_texts_without_known_features_score_zero_and_are_dropped(spark, model):
    texts = [None, "", "12 + 34 ́", "漢字", generate_text("new", 30, "fr")]
    assert predict_languages(spark, model, texts) == [("und", 0)] * 3 + [
        ("de", 0),
        ("fr", pytest.approx(1)),
    ]
    assert_rows(
        drop_unidentified(create_docs_df(spark, enumerate(texts)), model),
        [(4, texts[4])],
    )


@pytest.mark.parametrize("learned", [["en"], ["de", "en"]])
def test_drops_unseen_language_with_same_script(spark, training, learned):
    model = LanguageIdentifier.fit(training.filter(F.col("lang").isin(learned)))
    rows = [
        (lang, generate_text(f"new {n_words}", n_words, lang))
        for lang in SYLLABLES
        for n_words in (30, 100, 2000)
    ]
    assert_rows(
        drop_unidentified(create_labelled_df(spark, rows), model),
        [row for row in rows if row[0] in learned],
    )


def test_long_text_is_not_truncated(spark, model):
    assert (
        predict_languages(
            spark, model, [f"{generate_text(1, 4000)} {generate_text(2, 9000, 'de')}"]
        )[0][0]
        == "de"
    )


def test_fit_respects_size_limits_and_retains_every_language(spark, training):
    small_model = LanguageIdentifier.fit(training, sample_bytes=1, most_entries=900)
    assert len(small_model.gain) <= 900
    texts = [generate_text("unseen", 50, lang) for lang in SYLLABLES]
    assert [lang for lang, _ in predict_languages(spark, small_model, texts)] == list(
        SYLLABLES
    )


def test_model_without_labels_only_drops_texts_with_no_letters(spark, training):
    empty_model = LanguageIdentifier.fit(training.withColumn("lang", F.lit(None)))
    assert predict_languages(spark, empty_model, ["word"]) == [("und", 0)]
    assert_rows(
        drop_unidentified(
            create_docs_df(spark, [(1, "word"), (2, "42"), (3, None)]), empty_model
        ),
        [(1, "word")],
    )
