"""Test source mixing against an iterative reference allocation, and check the weighted sampling distribution."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from cohorts.llm.documents import HOT_KEY_THRESHOLD
from cohorts.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from cohorts.llm.queries import MIXTURE, source_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, rows


def reference_targets(sizes: dict, mixture: MixtureConfig) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(mixture.weights),
        )
    )
    capped_targets = {}
    while True:
        budget = mixture.budget * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = [source for source in sizes if source not in capped_targets]
        targets = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        limits = {source: mixture.max_epochs * sizes[source] for source in uncapped}
        if not (
            newly_capped := {
                source: limit
                for source, limit in limits.items()
                if targets[source] > limit
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_meets_targets(plan: list, mixture: MixtureConfig) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes, mixture).items():
        group = by_source[source]
        copies = [row.copies for row in group]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - target)
            <= max(row.size for row in group) / 2
        )
        assert max(copies) <= min(min(copies) + 1, mixture.max_epochs)


def test_query_meets_every_target(spark, medium_data):
    plan = source_mixture(spark, medium_data).collect()
    sizes = [
        (doc["doc_id"], len(words(doc["text"])))
        for doc in read_sample_rows(medium_data)
    ]
    assert_rows([(row.doc_id, row.size) for row in plan], sizes)
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_meets_targets(plan, MIXTURE)


@pytest.mark.parametrize(
    "mixture",
    [
        MIXTURE,
        MixtureConfig((3, 1), budget=0.3),
        MixtureConfig((1,), budget=9, max_epochs=3),
    ],
)
def test_meets_targets_with_skewed_sources(spark, mixture):
    sources = ["hot"] * 12 + ["B", "a", "é", "～", "😀", "", None, "a", "a", "B"]
    docs = documents(
        spark,
        [(n, generate_text(n, n % 23), sources[n % len(sources)]) for n in range(500)]
        + [(-1, "", "void")],
    )
    assert_meets_targets(plan_mixture(docs, mixture).collect(), mixture)


def test_sampling_is_proportional_to_quality(spark):
    docs = documents(spark, [(n, "word") for n in range(12_000)])
    quality = F.expr("array(1, 4, 0, null)[int(doc_id % 4)]")
    sample_counts = Counter(
        row.doc_id % 4
        for row in mix_sources(
            docs, MixtureConfig((1,), budget=0.05), quality=quality
        ).collect()
    )
    assert sample_counts.total() == 600 and set(sample_counts) == {0, 1}
    assert 3 < sample_counts[1] / sample_counts[0] < 4.8


def test_named_weights_exclude_unlisted_sources(spark):
    docs = documents(spark, [(n, "word", ["a", None, "c"][n % 3]) for n in range(120)])
    mixed = mix_sources(
        docs, MixtureConfig({"a": 2, None: 1, "absent": 7}, budget=0.75)
    )
    assert_rows(mixed.groupBy("source").count(), [("a", 60), (None, 30)])


def test_meets_targets_with_many_null_id_duplicates(spark):
    num_duplicates = 2 * HOT_KEY_THRESHOLD
    docs = documents(
        spark,
        [(None, "copy", "hot")] * num_duplicates
        + [(n, "word", "cold") for n in range(10)],
    )
    mixed = mix_sources(docs, MixtureConfig((1,), budget=1.5))
    assert_rows(
        mixed.groupBy("source").count(),
        [("cold", 20), ("hot", (num_duplicates + 10) * 3 // 2 - 20)],
    )


def test_handles_edge_case_rows_regardless_of_partitioning(spark, either_join):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    plan = plan_mixture(docs.coalesce(1), MIXTURE).collect()
    assert_rows(
        [(row.doc_id, row.size) for row in plan],
        [(row[0], len(words(row[1]))) for row in EDGE_CASE_ROWS],
    )
    assert_meets_targets(plan, MIXTURE)

    mixed = mix_sources(docs.repartition(7), MIXTURE)
    actual = [(row.doc_id, len(words(row.text))) for row in mixed.collect()]
    assert_rows(
        actual, [(row.doc_id, row.size) for row in plan for _ in range(row.copies)]
    )
    assert mixed.columns == docs.columns


def test_empty_input_or_null_text_produces_no_samples(spark):
    assert rows(mix_sources(documents(spark, []), MIXTURE)) == []
    assert rows(
        plan_mixture(documents(spark, [(1, None)]), MIXTURE).select("target", "copies")
    ) == [(0.0, 0)]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"a": -1})
