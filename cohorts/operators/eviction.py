"""Sequential replay of saves, with FIFO eviction, for accounts that exceed the list limit.

Whether a save takes effect depends on whether its song has already been evicted, which depends on
every earlier save. No window or aggregate expresses this, and a shared account may have more saves
than fit in one task.

Each account's saves are therefore split into consecutive chunks of bounded size. All chunks are
replayed in parallel from an empty list, then again from the previous chunk's result. This is enough
when a result does not depend on the initial state. Later iterations replay only each account's first
stale chunk, whose initial state is final. The result is exact, and no chunk is replayed more than
three times.
"""

import math
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.operators.songs import SONG_KEY_COLUMN, key
from cohorts.workspace import materialize

CHUNK_ROWS = 500_000

_CHUNK = ["account_id", "chunk"]


def get_retained_saves(saves: DataFrame, limit: int) -> DataFrame:
    """Return the saves that remain on each account's list after all evictions.

    ``saves`` must include ``account_id`` and the song name columns. Within an account, only duplicate
    rows may tie on ``moment`` and ``turn``.
    """
    num_partitions = math.ceil(saves.count() / CHUNK_ROWS)
    if num_partitions == 0:
        return saves.limit(0)
    if num_partitions == 1:
        return _play(saves.withColumn("chunk", F.lit(0)), limit).drop("chunk")

    partitioned = saves.distinct().repartitionByRange(
        num_partitions, "account_id", "moment", "turn"
    )
    chunked = materialize(partitioned.withColumn("chunk", F.spark_partition_id()))
    chunks = materialize(chunked.select(*_CHUNK).distinct())
    results = materialize(_play(chunked, limit))
    stale = scheduled = materialize(
        chunks.join(_carry_over_saves(chunks), _CHUNK, "semi")
    )
    # Each file holds one range partition, so filtering on partition ID skips all other files.
    while partition_ids := [
        row.chunk for row in scheduled.select("chunk").distinct().collect()
    ]:
        chunk_saves = chunked.filter(F.col("chunk").isin(partition_ids)).join(
            scheduled, _CHUNK, "semi"
        )
        initial_saves = materialize(
            _carry_over_saves(results).join(scheduled, _CHUNK, "semi")
        )
        replayed = materialize(_play(chunk_saves.unionByName(initial_saves), limit))
        changed = replayed.join(results, [*_CHUNK, "moment", "turn"], "anti")
        results = materialize(
            results.join(scheduled, _CHUNK, "anti").unionByName(replayed)
        )
        next_stale = stale.join(scheduled, _CHUNK, "anti").unionByName(
            chunks.join(_carry_over_saves(changed), _CHUNK, "semi")
        )
        stale = materialize(next_stale)
        scheduled = materialize(
            stale.groupBy("account_id").agg(F.min("chunk").alias("chunk"))
        )

    last_chunks = chunks.groupBy("account_id").agg(F.max("chunk").alias("chunk"))
    return results.join(last_chunks, _CHUNK, "semi").drop("chunk")


def _carry_over_saves(results: DataFrame) -> DataFrame:
    """Assign each chunk's retained saves to the next chunk, where they sort first and rebuild the list."""
    return results.withColumn("chunk", F.col("chunk") + 1)


def _play(saves: DataFrame, limit: int) -> DataFrame:
    def replay_chunk(chunk: pa.Table) -> pa.Table:
        ordered = chunk.sort_by([("moment", "ascending"), ("turn", "ascending")])
        queue, index_by_song = deque(), {}
        for row_index, song_key in enumerate(ordered[SONG_KEY_COLUMN].to_pylist()):
            if song_key not in index_by_song:
                index_by_song[song_key] = row_index
                queue.append(song_key)
                if len(queue) > limit:
                    del index_by_song[queue.popleft()]
        return ordered.take(list(index_by_song.values())).drop_columns(SONG_KEY_COLUMN)

    return (
        saves.select("*", key())
        .groupBy(*_CHUNK)
        .applyInArrow(replay_chunk, saves.schema)
    )
