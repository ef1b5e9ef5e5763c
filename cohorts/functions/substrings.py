"""Multi-pattern substring matching that avoids testing every term against every text.

Terms are compiled into Aho-Corasick automata, each of which scans a text in a single pass. The terms are
split into size-bounded shards that are broadcast one at a time, so texts are never shuffled regardless
of the number of terms.
"""

import math
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.ranking import with_running_total
from cohorts.workspace import materialize

# An automaton of this many characters takes up to 200 MB in each Python worker.
SHARD_CHARACTERS = 4_000_000


def match_terms(
    df: DataFrame, texts: Sequence[Column], terms_df: DataFrame
) -> DataFrame:
    """Return each row once per distinct term that is a literal substring of any of its ``texts``.

    ``terms_df`` has the single column ``term``. Null and empty terms match nothing. The result has the
    columns of ``df`` plus ``term``.
    """
    terms_df = materialize(terms_df.filter("term != ''").distinct())
    (total_chars,) = terms_df.agg(F.sum(F.length("term"))).first()
    if not total_chars:
        return df.limit(0).withColumn("term", F.lit(""))
    if total_chars <= SHARD_CHARACTERS:
        return _explode_matches(df, texts, _broadcast_automaton(terms_df))

    df, match_dfs = materialize(df), []
    term_offsets_df = materialize(
        with_running_total(terms_df, ["term"], F.length("term"), "start")
    )
    for shard in range(math.ceil(total_chars / SHARD_CHARACTERS)):
        starts_in_shard = F.col("start").between(
            shard * SHARD_CHARACTERS, (shard + 1) * SHARD_CHARACTERS - 1
        )
        automaton = _broadcast_automaton(term_offsets_df.filter(starts_in_shard))
        match_dfs.append(materialize(_explode_matches(df, texts, automaton)))
        automaton.destroy()
    return union_by_name(match_dfs)


def _broadcast_automaton(terms_df: DataFrame) -> Broadcast:
    automaton = ahocorasick.Automaton()
    for term in terms_df.toArrow()["term"].to_numpy():
        automaton.add_word(term, term)
    automaton.make_automaton()
    return terms_df.sparkSession.sparkContext.broadcast(automaton)


def _explode_matches(
    df: DataFrame, texts: Sequence[Column], automaton: Broadcast
) -> DataFrame:
    @F.arrow_udf("array<string>")
    def find_terms(*columns: pa.Array) -> pa.Array:
        # A shard is empty if one long term spans it, and scanning with an empty automaton raises an error.
        scan = automaton.value.iter if len(automaton.value) else lambda text: ()
        batch = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        matches = [
            {term for text in row if text for _, term in scan(text)} for row in batch
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return df.withColumn("term", F.explode(find_terms(*texts)))
