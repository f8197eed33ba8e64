"""Test language identification against held-out labels. The toy languages defined here are synthetic."""

import zlib

import pytest
from pyspark.sql import functions as F

from flagwright.llm.languages import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from flagwright.llm.queries import language_predictions, read_table
from flagwright.sources.tables import local_table
from tests.llm.support import collect_sorted_by_id, make_corpus, generate_text
from tests.support import assert_rows_equal, data_dir, records

SYLLABLES = {
    "da": "en er de ke ste øj æl",
    "nb": "en er de ke ste øy kj",
    "sv": "en er de ke ste ör äl",
    "ru": "на по ст ро ые эт",
    "uk-UA": "на по ст ро ії єт",
    "zh": "的 一 是 了 我",
}


def make_labelled_corpus(spark, seeds):
    rows = [
        (lang, generate_text(seed, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]
    return local_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(make_labelled_corpus(spark, range(60)), max_examples=40)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_predicts_language_of_held_out_documents(spark, size):
    lang_by_id = {row.doc_id: row.lang for row in records(size, "documents")}
    rows = language_predictions(spark, data_dir(size)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    baseline = language_predictions(spark, data_dir("sf0.001"))
    relabelled = docs.join(baseline, "doc_id").withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(docs.lang)
    )
    relabelled.select("doc_id", "text", "lang").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(language_predictions(spark, str(tmp_path)), baseline)


def test_distinguishes_languages_in_same_family(spark, model):
    assert list(model.families) == [("da", "nb", "sv"), ("ru", "uk-UA"), ("zh",)]
    assert len(model.machines) == 3 + 3 + 1
    assert (
        identify_languages(make_labelled_corpus(spark, range(100, 150)), model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5000, SYLLABLES['ru'])} {generate_text(2, 250_000, SYLLABLES['sv']).upper()}"
    assert (
        identify_languages(make_corpus(spark, [text]), model).first().lang_pred == "sv"
    )


def test_texts_without_letters_are_undetermined_and_low_confidence_texts_are_dropped(
    spark, model
):
    texts = [
        None,
        "",
        "12 - 34",
        "🙂 … ½",
        "ฟ",
        generate_text(500, 30, SYLLABLES["da"]),
    ]
    rows = collect_sorted_by_id(identify_languages(make_corpus(spark, texts), model))
    assert [row[2:] for row in rows[:4]] == [("und", 0.0)] * 4 and rows[
        4
    ].lang_pred in SYLLABLES
    assert_rows_equal(
        drop_unidentified(make_corpus(spark, texts), model, min_score=0.8),
        [(5, texts[5])],
    )


def test_handles_single_language_and_empty_models(spark):
    docs = make_corpus(spark, ["word", "1"])
    schema = "lang string, text string"
    single_lang_model = fit_languages(
        local_table(
            spark, [("en", "a"), ("en", "a"), ("de", "1"), ("fr", None)], schema
        )
    )
    assert [
        row[2:]
        for row in collect_sorted_by_id(identify_languages(docs, single_lang_model))
    ] == [("en", 1.0), ("und", 0.0)]
    empty_model = fit_languages(local_table(spark, [(None, "a")], schema))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert_rows_equal(drop_unidentified(docs, empty_model), [(0, "word")])
