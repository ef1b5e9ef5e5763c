"""Test line-level quality rules on examples, and document metrics against a Python reference implementation."""

import random
from collections import Counter

from cohorts.llm.quality import apply_quality_rules
from cohorts.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_removes_only_lines_that_fail_quality_rules(spark):
    valid_lines = [
        generate_text(1, 150),
        "",
        "Yes.",
        "It cost $5 (a 10% rise).",
        "これは文です。",
        generate_text(2, 60) + " We use cookies to bake.",
    ]
    invalid_lines = [
        *("Home | News | Sport | Contact", "Shop > Shoes > Boots", "  Read more »"),
        *("© 2020 Example. All Rights Reserved.", "Please enable JavaScript."),
        *("a caption without an end", "BUY!! NOW!! CHEAP!!", "so### much$$$ noise***."),
    ]
    text = "\n".join(
        [*invalid_lines[:4], *valid_lines[:3], *invalid_lines[4:], *valid_lines[3:]]
    )
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join(valid_lines) and row.text == text and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 3)
    assert row.lost_share == len("".join(invalid_lines)) / len(
        "".join(valid_lines + invalid_lines)
    )


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    body = generate_text(3, 200)[:699] + "."
    docs = documents(
        spark,
        [
            (removed_chars, f"{body}\n{'x' * removed_chars}")
            for removed_chars in (300, 301)
        ],
    )
    result = apply_quality_rules(docs).select("doc_id", "base_failed", "kept")
    assert rows(result) == [(300, False, True), (301, False, False)]
    assert rows(apply_quality_rules(docs, rules={}).select("kept")) == [
        (True,),
        (True,),
    ]


def test_metrics_match_reference_for_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é# ",
        "a\n",
        "\n",
        " \r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
    ]
    repetitive_rows = [
        (n, "".join(rng.choices(fragments[: rng.randint(1, 10)], k=n)))
        for n in range(200)
    ]
    input_rows = [*EDGE_CASE_ROWS, *repetitive_rows]
    result = apply_quality_rules(with_conflicting_columns(documents(spark, input_rows)))
    assert_rows(
        result.select(METRIC_COLUMNS),
        [reference_metrics(*row[:2]) for row in input_rows],
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert rows(apply_quality_rules(documents(spark, []))) == []


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_data):
    result = quality_verdicts(spark, medium_data)
    assert_rows(
        result.select(METRIC_COLUMNS),
        [
            reference_metrics(doc["doc_id"], doc["text"])
            for doc in read_sample_rows(medium_data)
        ],
    )
    assert "Exchange" not in physical_plan(result)

    labels = {
        label["doc_id"]: label["quality"]
        for label in read_sample_rows(medium_data, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in result.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
