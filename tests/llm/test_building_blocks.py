"""Test document joins, prefix sums and connected components against expected results computed in Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohorts.llm.components import connected_components
from cohorts.llm.documents import (
    join_documents,
    join_documents_salted,
    extract_metadata,
)
from cohorts.llm.prefix_sums import with_prefix_sums
from cohorts.llm.queries import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, settings, table

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def test_document_join_shuffles_each_side_once(spark, small_data):
    docs = read_corpus_table(spark, small_data)
    joined = join_documents(
        docs, ["text"], extract_metadata(docs, ["text"]).select("key")
    )
    assert physical_plan(joined).count("Exchange") == 2
    assert_rows(joined, docs)


def test_salted_join_spreads_hot_key_across_partitions(spark, either_join):
    input_rows = [*EDGE_CASE_ROWS, *[(None, "a copy without an id")] * 900]
    docs = with_conflicting_columns(documents(spark, input_rows))
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        joined = join_documents_salted(
            docs, ["text"], extract_metadata(docs, ["text"]), hot_repeats=50
        )
        actual = joined.select(
            "doc_id", "text", "row", F.spark_partition_id().alias("task")
        ).collect()
    assert joined.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in input_rows
    )
    assert len({row.row for row in actual}) == len(input_rows)
    assert max(Counter(row.task for row in actual).values()) < len(input_rows) / 3


@pytest.mark.parametrize("size", [0, 5, 600])
def test_prefix_sums_accumulate_across_range_partitions(spark, size):
    rng = random.Random(size)
    input_rows = [
        (rng.choice(["hot", "hot", "hot", None, f"g{n % 40}"]), n, rng.randrange(9))
        for n in range(size)
    ]
    running_counts = Counter()
    running_totals = Counter()
    expected = []
    for group, number, amount in input_rows:
        expected.append((number, running_counts[group], running_totals[group]))
        running_counts[group] += 1
        running_totals[group] += amount

    with settings(spark, MANY_PARTITIONS_SETTINGS):
        input_df = table(spark, "name string, number long, amount long", input_rows)
        result = with_prefix_sums(
            input_df, ["name"], ["number"], rank=F.lit(1), ahead=F.col("amount")
        )
        assert_rows(result.select("number", "rank", "ahead"), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    expected = [list(range(200)), list(range(1000, 1050)), [-5, 2**62]]
    edges = [
        *zip(expected[0], expected[0][1:]),
        *((1049, leaf) for leaf in expected[1]),
        expected[2],
        expected[2][::-1],
    ]
    components = defaultdict(list)
    for node, component_id in rows(
        connected_components(table(spark, "a long, b long", edges))
    ):
        components[component_id].append(node)
    assert sorted(components.values()) == sorted(expected)
    assert all(component_id in nodes for component_id, nodes in components.items())


def test_self_loop_produces_no_components(spark):
    assert rows(connected_components(table(spark, "a long, b long", [(1, 1)]))) == []
