"""Test secret scanning against a Python reference implementation. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohorts.llm.queries import secret_spans
from cohorts.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, table

HEX_KEY = "9f2c41d7e08b36a5c1f4d92e7b0a6835"
BASE64_KEY = "qZ7vK2mXe9TbR4wLh0JcN6yUd3GsF8pA"
SECRET_KINDS = ["assign", "access", "hex", "entropy"]
SECRET_PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def highest_entropy(text: str, width: int) -> float:
    windows = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in counts.values())
        for counts in windows
    )


def scan(
    text: str, classes=CHARACTER_CLASSES, whole_matches=False
) -> list[tuple[str, int, int]]:
    findings = {
        (match.start(0 if whole_matches else group), kind_index, match.end(group))
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    }
    findings |= {
        (match.start(), 3, match.end())
        for char_class in classes
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text)
        if len(match[0]) >= char_class.window
        and highest_entropy(match[0], char_class.window) >= char_class.min_entropy
    }
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(findings)
    ]


def redact(text: str) -> str:
    characters = list(text)
    for _, start, end in scan(text):
        characters[start:end] = "\0" * (end - start)
    return re.sub("\0+", "[REDACTED]", "".join(characters))


def collect_findings(docs, **options) -> dict:
    return {
        row.doc_id: list(map(tuple, row.secrets))
        for row in find_secrets(docs, **options).collect()
    }


@pytest.fixture(scope="module")
def tangled_texts() -> list[str]:
    fragments = [
        *(
            "token",
            "Api_Key",
            "PASSWD",
            "ſecret",
            "=",
            ": ",
            " ",
            '"',
            "\n",
            "é",
            "😀",
            "\ufeff",
            "abc",
            "x.y-z",
        ),
        *(
            "AKIA",
            "Q7ZP4M2W",
            HEX_KEY[:12],
            HEX_KEY,
            BASE64_KEY,
            "token=",
            "secret = '",
        ),
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]


def test_findings_match_reference_scanner(spark, tangled_texts):
    findings = collect_findings(
        documents(spark, enumerate(tangled_texts)), allow_list=()
    )
    assert findings == dict(enumerate(map(scan, tangled_texts)))
    assert {kind for spans in findings.values() for kind, _, _ in spans} == set(
        SECRET_KINDS
    )


def test_redaction_merges_overlaps_and_preserves_other_text(spark, tangled_texts):
    redacted = redact_secrets(documents(spark, enumerate(tangled_texts)), allow_list=())
    assert_rows(
        redacted.select("doc_id", "text"), enumerate(map(redact, tangled_texts))
    )


def test_value_below_min_length_still_consumes_regex_match(spark):
    docs = documents(
        spark, [(1, "token=token = abcdefg"), (2, "😀 password: 'hunter22'")]
    )
    assert collect_findings(docs) == {1: [], 2: [("assign", 13, 21)]}


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(1)
    alphabets = (characters.alphabet[: rng.randint(1, 64)] for _ in range(60))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 90))) for alphabet in alphabets
    ]
    texts.append(characters.alphabet[0] * 50 + characters.alphabet)
    actual = table(spark, "run string", zip(texts)).select(
        "run", max_window_entropy(F.col("run"), characters)
    )
    assert_rows(
        actual, [(text, highest_entropy(text, characters.window)) for text in texts]
    )


def test_sliding_window_detects_key_in_low_entropy_padding(spark):
    padded = "A" * 200 + BASE64_KEY + "A" * 200
    assert highest_entropy(padded, len(padded)) < 1
    assert collect_findings(documents(spark, [(1, f"see {padded}.")])) == {
        1: [("entropy", 4, 436)]
    }


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "/Quick/Brown/Foxes/Jump/Over/Lazy/Dwarfs_2049",
        "JumpingWizardsVexedQuickBlowFly",
        f"sha256-{BASE64_KEY}",
        f"{BASE64_KEY}EXAMPLE",
        "830194756201938475610293847561",
    ]
    docs = documents(spark, enumerate(false_positives))
    assert all(
        spans[-1][0] == "entropy"
        for spans in collect_findings(docs, allow_list=()).values()
    )
    assert collect_findings(docs) == {0: [], 1: [], 2: [], 3: [], 4: [("hex", 0, 30)]}
    assert collect_findings(documents(spark, [(1, HEX_KEY)]), allow_list=[HEX_KEY]) == {
        1: [("hex", 0, 32)]
    }


def test_handles_long_strings_and_thousands_of_findings(spark):
    line = "é token=abcdefg\n"
    docs = documents(spark, [(1, line * 20_000), (2, "word-" * 40_000)])
    assert collect_findings(docs) == {
        1: [("assign", 16 * n + 8, 16 * n + 15) for n in range(20_000)],
        2: [],
    }
    assert (
        redact_secrets(docs).filter("doc_id = 1").first().text
        == "é token=[REDACTED]\n" * 20_000
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert rows(find_secrets(docs).select(F.size("secrets"))) == [(0,)] * len(
        EDGE_CASE_ROWS
    )
    assert redact_secrets(docs).columns == docs.columns
    assert_rows(
        redact_secrets(docs).select("doc_id", "text", "_record"),
        docs.select("doc_id", "text", "_record"),
    )
    assert collect_findings(documents(spark, [])) == {}


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, medium_data):
    def build_expected_row(doc: dict) -> tuple:
        spans = scan(doc["text"], classes=(), whole_matches=True)
        spans_csv = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_KINDS[:3])
        return doc["doc_id"], *counts, hashlib.sha256(spans_csv.encode()).hexdigest()

    result = secret_spans(spark, medium_data)
    assert_rows(
        result.drop("spans", "n_entropy"),
        map(build_expected_row, read_sample_rows(medium_data)),
    )
    assert result.filter("n_entropy > n_hex").isEmpty()
    assert not re.search("Python|Exchange", physical_plan(result))


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ["😀 Password: 'hunter22'", f"token={HEX_KEY}", "password = short", None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 0, 0, "assign:2:21"),
        (1, 1, 0, 1, "assign:0:38,hex:6:38"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    assert_rows(
        secret_spans(spark, str(tmp_path)).drop("spans", "n_entropy"),
        [
            (*counts, hashlib.sha256(spans_csv.encode()).hexdigest())
            for *counts, spans_csv in expected
        ],
    )
