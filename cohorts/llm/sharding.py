"""Assign documents to shards, stratified by source.

Each source's documents are randomly ordered and spaced evenly between 0 and 1. Sorting all documents by
this fractional rank interleaves the sources proportionally, so any contiguous range matches the corpus's
source distribution. This includes every shard and every range of slots within a shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import uniform
from cohorts.llm.documents import join_documents_salted, extract_metadata
from cohorts.llm.prefix_sums import with_prefix_sums

SLOTS_PER_TASK = 50_000

_CONTENT_COLUMNS = ("text", "source")


def plan_shards(
    docs: DataFrame, shards: int, seed: int = 42, **extra_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, assigned ``shard`` and ``slot``, and any ``extra_cols``.

    Shards and their slots are numbered consecutively from 0, and shard row counts differ by at most one.
    Some shards are empty if there are fewer rows than shards. Texts are read once and never shuffled.

    A null source is treated as its own source. Null, empty and long texts each count as one row. Ties are
    broken by id. Ids may be null or non-unique, and duplicate rows each get a slot. The result is deterministic
    regardless of input order or partitioning. Other columns are ignored, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    source = F.col("source").cast("string").alias("source")
    metadata = extract_metadata(
        docs,
        _CONTENT_COLUMNS,
        origin=F.struct(source),
        notes=F.struct(
            source, *(column.alias(name) for name, column in extra_cols.items())
        ),
    )
    randomized = metadata.withColumn("draw", uniform(seed, "key"))
    ranked = with_prefix_sums(
        randomized, ["origin"], ["draw", "key", "row"], rank=F.lit(1)
    )
    with_source_counts = lookup_join(
        ranked,
        metadata.groupBy("origin").agg(F.count("*").alias("members")),
        ["origin"],
    )

    # Use a random offset per source; otherwise all single-document sources would end up in the same shard.
    fractional_rank = (F.col("rank") + uniform(seed, "origin")) / F.col("members")
    normalized = with_source_counts.select(
        "key", "notes", "origin", "rank", fractional_rank.alias("fraction")
    )
    interleaved = with_prefix_sums(
        normalized, [], ["fraction", "origin", "rank"], place=F.lit(1)
    )

    n_rows = metadata.count()
    shard = F.expr(f"int(place * {shards} div {max(n_rows, 1)})")
    shard_start = F.expr(f"(bigint(shard) * {n_rows} + {shards - 1}) div {shards}")
    assignments = interleaved.withColumn("shard", shard).withColumn(
        "slot", F.col("place") - shard_start
    )
    return assignments.select("key.doc_id", "shard", "slot", "notes.*", "key")


def shard_documents(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns from ``plan_shards``, overwriting existing columns with those names."""
    return join_documents_salted(
        docs,
        _CONTENT_COLUMNS,
        plan_shards(docs, shards, seed).select("key", "shard", "slot"),
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int, seed: int = 42) -> None:
    """Write the documents as Parquet to new ``<output_dir>/shard=<n>`` partitions, with each file sorted by slot.

    The number of tasks writing a shard scales with its size.
    """
    sharded = shard_documents(docs, shards, seed).repartition(
        "shard", F.expr(f"slot div {SLOTS_PER_TASK}")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
