"""Detect candidate duplicates in mostly unique data, shuffling only key hashes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_HASH_COLUMN = "_key_hash"

# Maximum Bloom filter size in 64-bit words, regardless of table size. Each key sets a few bits in a single word.
_WORDS = 1 << 19
_BLOOM_BITS_PER_KEY = 4


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur in more than one row, as `KEY_HASH_COLUMN`. Null keys are included."""
    return (
        rows.groupBy(F.xxhash64(*keys).alias(KEY_HASH_COLUMN))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def mark_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], repeated: DataFrame
) -> DataFrame:
    """Add `KEY_HASH_COLUMN` without shuffling `rows`: the key hash if it may be in `repeated`, otherwise null.

    Only a Bloom filter of bounded size is broadcast. It has no false negatives, but its false positive rate rises
    as it fills with millions of hashes, so callers must still compare the marked rows by key.
    """
    key_hash = F.col(KEY_HASH_COLUMN)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = repeated.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    return (
        rows.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys))
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(
            KEY_HASH_COLUMN,
            F.when(F.col("_bits").bitwiseAND(key_mask) == key_mask, key_hash),
        )
        .drop("_word", "_bits")
    )
