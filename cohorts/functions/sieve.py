"""A Bloom filter that rules out most unmatched rows without a shuffle when the key set is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.workspace import materialize

# This many keys per 64-bit word gives a false positive rate of about 2%.
KEYS_PER_WORD = 4
# Caps the broadcast size. Past the cap the false positive rate rises, but there are never false negatives.
MAX_WORDS = 2**19


class BloomFilter:
    """A Bloom filter over ``keys_df``, which is scanned twice. Probed DataFrames need the same key columns and types."""

    def __init__(self, keys_df: DataFrame):
        hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
        num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        self._word: Column = F.expr(f"pmod(shiftright({hash_sql}, 12), {num_words})")
        self._bits: Column = F.expr(
            f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
        )
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is true for all matching keys and a few false positives."""
        joined_df = df.withColumn("_word", self._word).join(
            F.broadcast(self._words), "_word", "left"
        )
        return joined_df.select(
            *df.columns,
            F.col("_bits")
            .bitwiseAND(self._bits)
            .eqNullSafe(self._bits)
            .alias(output_col),
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return self.mark(df, "_passes").filter("_passes").drop("_passes")
