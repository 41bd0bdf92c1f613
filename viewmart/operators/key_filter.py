"""Filter a large table by a set of keys without shuffling the table."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from viewmart.operators.skew import Lookup

# Caps the broadcast size, at 16 bytes per word. Beyond this capacity, the false positive rate rises.
MAX_WORDS = 1 << 23

_KEYS_PER_WORD = 2
_SPARE_WORDS = 1024
_BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter over the ``columns`` of ``keys``. Each key is hashed to four bits of one 64-bit word.

    The words are broadcast, so each task can rule out non-matching rows locally, regardless of the size and
    number of keys. ``keys`` is read several times, so it should be materialized.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        self._keys = keys.select(*columns)
        self._columns = list(columns)
        n_words = min(MAX_WORDS, _SPARE_WORDS + ceil(keys.count() / _KEYS_PER_WORD))
        # The hash depends on the data type, so cast to support probing with wider or narrower key types.
        key_hash = xxhash64(
            *[col(name).try_cast(keys.schema[name].dataType) for name in columns]
        )
        self._word = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
        bit_positions = [
            shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(_BITS_PER_KEY)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        self._mask = reduce(Column.bitwiseOR, bits)
        self._words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._probe(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rejects: the complement of ``candidates``."""
        return self._probe(df, "left_anti")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows with a matching key, using null-safe equality."""
        key = struct(*self._columns).alias("_key")
        key_lookup = Lookup(self._keys.select(key).distinct(), ["_key"])
        return key_lookup.join(self.candidates(df).select("*", key), "left_semi").drop(
            "_key"
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = col("_bits").bitwiseAND(self._mask) == self._mask
        return df.join(
            broadcast(self._words), (self._word == col("_word")) & all_bits_set, how
        )
