"""Test held-out accuracy and rejection rules for language identification."""

import zlib

import pytest
from pyspark.sql import functions as F

from cohorts.llm.language import identify_languages, train_language_dictionaries
from cohorts.llm.queries import language_predictions, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    write_data_folder,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def dictionaries(spark, medium_data) -> dict[str, bytes]:
    return train_language_dictionaries(
        read_corpus_table(spark, medium_data).filter("doc_id % 2 = 0")
    )


def collect_predictions(spark, texts, dictionaries) -> list[tuple]:
    predictions = identify_languages(documents(spark, enumerate(texts)), dictionaries)
    return [
        (row.lang_pred, row.rejected) for row in predictions.orderBy("doc_id").collect()
    ]


def test_held_out_accuracy(spark, medium_data):
    docs = {doc["doc_id"]: doc for doc in read_sample_rows(medium_data)}
    high_quality_ids = {
        label["doc_id"]
        for label in read_sample_rows(medium_data, "labels")
        if label["quality"]
    }
    result = language_predictions(spark, medium_data).collect()
    held_out = [row for row in result if row.held_out]

    assert {row.doc_id for row in held_out} == {
        n for n in docs if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert len(result) == len(docs) and all(0 <= row.score <= 1 for row in result)
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert not any(
        row.rejected
        for row in result
        if row.doc_id in high_quality_ids and len(words(docs[row.doc_id]["text"])) > 30
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_data, tmp_path):
    relabelled = read_corpus_table(spark, small_data).withColumns(
        {
            "lang": F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)"),
            "source": F.lit("other"),
        }
    )
    relabelled_dir = write_data_folder(relabelled.repartition(5), tmp_path)
    assert_rows(
        language_predictions(spark, relabelled_dir),
        language_predictions(spark, small_data),
    )


def test_prediction_uses_full_text(spark, medium_data, dictionaries):
    def read_held_out_text(lang: str) -> str:
        return " ".join(
            doc["text"]
            for doc in read_sample_rows(medium_data)
            if doc["lang"] == lang and doc["doc_id"] % 2
        )

    assert collect_predictions(
        spark,
        [read_held_out_text("en")[:10_000] + read_held_out_text("de")],
        dictionaries,
    ) == [("de", False)]


def test_texts_without_letters_and_unknown_scripts_are_rejected(spark, dictionaries):
    texts = [None, "", "12 ² 😀 !", "Καλημέρα σας, τι κάνετε σήμερα το πρωί;"]
    *non_alphabetic, greek = collect_predictions(spark, texts, dictionaries)
    assert non_alphabetic == [("und", True)] * 3
    assert greek[0] in dictionaries and greek[1]


def test_predictions_with_tied_single_or_no_dictionaries(spark, dictionaries):
    text = dictionaries["en"][:400].decode(errors="ignore")
    assert collect_predictions(
        spark, [text], {"b": dictionaries["en"], "a": dictionaries["en"]}
    ) == [("b", True)]
    assert collect_predictions(spark, [text], {"en": dictionaries["en"]}) == [
        ("en", False)
    ]
    assert collect_predictions(spark, [text], {}) == [("und", True)]


def test_training_sample_size_is_bounded(spark, small_data):
    trained_dicts = train_language_dictionaries(
        read_corpus_table(spark, small_data), sample_rows=3, excerpt_chars=50
    )
    assert set(trained_dicts) == {"de", "en", "es", "fr"}
    assert all(
        0 < len(content.decode()) <= 3 * 51 for content in trained_dicts.values()
    )


def test_training_sample_excludes_duplicates_and_null_texts(spark):
    duplicate_rows = [(None, "again and again", "web", "copied")] * 20_000 + [
        (1, "something else", "web", "copied")
    ]
    sparse_rows = [(n, None, "web", "sparse") for n in range(20_000)] + [
        (-1, "the only text", "web", "sparse")
    ]
    trained_dicts = train_language_dictionaries(
        documents(spark, duplicate_rows + sparse_rows), sample_rows=8
    )
    assert trained_dicts["sparse"] == b"the only text"
    assert sorted(trained_dicts["copied"].split()) == sorted(
        b"again and again something else".split()
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (9, "123", "web", "digits"), (10, "x", "web", "tiny")],
        )
    )
    trained_dicts = train_language_dictionaries(docs)
    predictions = identify_languages(docs, trained_dicts).collect()
    assert (
        set(trained_dicts) == {"en", "fr", "tiny"}
        and len(predictions) == len(EDGE_CASE_ROWS) + 2
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in predictions
    )

    empty_df = documents(spark, [])
    assert (
        rows(identify_languages(empty_df, train_language_dictionaries(empty_df))) == []
    )
