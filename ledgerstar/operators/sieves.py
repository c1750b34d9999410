"""Bloom filters for pruning irrelevant rows before a shuffle.

Most fact keys are loaded once and never restated, but the restated keys can still be too many to broadcast. A
bounded-size Bloom filter of those keys splits rows at scan time, so only candidates reach the exact join or
aggregation. False positives become more frequent as the filter fills up, which costs time but never changes a result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.publishing import stored

# An 8 MB bit array, with a false positive rate of about 2% at six million keys.
BLOCKS = 1 << 16
WORDS_PER_BLOCK = 16
BITS_PER_KEY = 3


class KeySieve:
    """A Bloom filter over ``keys``, materialized in ``scratch_folder``. The keys may contain duplicates or nulls.

    DataFrames it is applied to must have the same key columns, with the same types.
    """

    def __init__(self, keys: DataFrame, scratch_folder: str | None = None):
        key_hash = F.xxhash64(*keys.columns)

        def extract_index(shift: int, size: int) -> Column:
            return F.shiftright(key_hash, shift).bitwiseAND(size - 1).cast("int")

        bit_masks = [
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), extract_index(6 * n, 64)
            )
            for n in range(BITS_PER_KEY)
        ]
        self.block = extract_index(32, BLOCKS)
        self.word = extract_index(24, WORDS_PER_BLOCK)
        self.bits = reduce(Column.bitwiseOR, bit_masks)
        positions = keys.select(
            self.block.alias("sieve_block"),
            self.word.alias("word"),
            self.bits.alias("bits"),
        )
        words = [
            F.bit_or(F.when(F.col("word") == n, F.col("bits")).otherwise(0))
            for n in range(WORDS_PER_BLOCK)
        ]
        self.blocks = stored(
            positions.groupBy("sieve_block").agg(F.array(*words).alias("sieve_words")),
            scratch_folder,
        )

    def mark(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is true if the key may be in the filter. Rows with the same key get the same flag."""
        is_candidate = (
            F.get("sieve_words", self.word).bitwiseAND(self.bits).eqNullSafe(self.bits)
        )
        joined = rows.join(
            F.broadcast(self.blocks), self.block == F.col("sieve_block"), "left"
        )
        return joined.withColumn(flag_column, is_candidate).drop(*self.blocks.columns)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose key may be in the filter and those whose key definitely is not."""
        flagged = self.mark(rows, "is_listed")
        is_candidate = F.col("is_listed")
        return flagged.filter(is_candidate).drop("is_listed"), flagged.filter(
            ~is_candidate
        ).drop("is_listed")


def build_changed_key_filter(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> KeySieve:
    """Build a Bloom filter of the keys whose rows differ between two snapshots of a table with one row per key.

    Only the key and a row hash are shuffled. The probability of missing a change is about one in 2**64.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*before.columns, *map(F.isnull, before.columns))
    hash_diffs = (
        before.unionByName(after)
        .groupBy(*key)
        .agg(F.bit_xor(row_hash).alias("difference"))
    )
    return KeySieve(hash_diffs.filter(F.col("difference") != 0).select(*key))
