"""Bin-pack document pieces into fixed-size training sequences, using few sequences and never splitting a piece.

Spark counts the pieces of each length, ``plan_patterns`` builds a packing plan from that histogram, and
Spark assigns the pieces of each length to their planned slots. The packing is therefore global, not per
partition, although only one count per length is collected to the driver.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import collect_bounded, create_local_df
from cohorts.llm.documents import unique_column_name
from cohorts.llm.packing_plan import PackingPattern, plan_patterns
from cohorts.llm.prefix_sums import with_prefix_sums
from cohorts.workspace import materialize

_PLACEMENT_SCHEMA = "length long, first_rank long, pieces long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and each is filled contiguously from offset 0. Raises an error if a length
    is null or not between 1 and ``capacity``. Pieces of equal length are assigned in id order, and ids may
    be null or non-unique; each duplicate row gets its own slot. Other columns are preserved, except that
    the two output columns overwrite any with the same name. Empty input gives empty output.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    piece_lengths = indexed.select(
        "doc_id",
        "piece",
        F.zeroifnull("length").cast("long").alias("length"),
        row_id_col,
    )
    counts = dict(
        collect_bounded(
            piece_lengths.groupBy("length").count(), capacity, "different lengths"
        )
    )
    placements = create_local_df(
        pieces.sparkSession,
        _iter_placements(plan_patterns(counts, capacity)),
        _PLACEMENT_SCHEMA,
    )

    slot_idx = F.col("rank") - F.col("first_rank")
    ranked = with_prefix_sums(
        piece_lengths, ["length"], ["doc_id", "piece", row_id_col], rank=F.lit(1)
    )
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        (slot_idx >= 0) & (slot_idx < F.col("pieces"))
    )
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
    return indexed.join(
        assigned.select(
            row_id_col, sequence_id.alias("sequence_id"), offset.alias("offset")
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    ``packed`` is the result of applying ``pack_pieces`` to the output of ``tokenize_and_split``. The size of
    each group is bounded by the sequence capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _iter_placements(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_SCHEMA`` row for each length in each pattern, giving the range of pieces assigned to it."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], per_sequence * num_sequences, first_sequence, per_sequence, offset
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
