"""Exact set membership using a Bloom filter cascade, built only from DataFrame operations.

The first filter holds the member keys. The second holds the first filter's false positives within
a known universe of keys, the third holds the members that are false positives of the second, and so
on until none remain (Larisch et al., "CRLite", IEEE S&P 2017). Lookups are then exact for every key
in the universe, need no join, and use little more space than the first filter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cupel.operators.search import array_literal
from cupel.storage import ScratchSpace


def _bit_position(key: Column, seed: Column, n_words: int) -> Column:
    return pmod(xxhash64(seed, key), lit(64 * n_words))


def _word_index(position: Column) -> Column:
    return shiftright(position, 6).cast("int")


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as its hash seeds and a bit array of 64-bit words."""

    probes: list[int]
    words: list[int]

    @classmethod
    def of(cls, keys: DataFrame, n_words: int, seeds: list[int]) -> BloomFilter:
        seeded_keys = keys.withColumn("probe", explode(lit(seeds)))
        position = _bit_position(col("key"), col("probe"), n_words)
        words_by_index = dict(
            seeded_keys.groupBy(_word_index(position))
            .agg(bit_or(_bit_mask(position)))
            .collect()
        )
        return cls(seeds, [words_by_index.get(i, 0) for i in range(n_words)])

    def passes(self, key: Column) -> Column:
        def is_bit_set(seed: Column) -> Column:
            position = _bit_position(key, seed, len(self.words))
            word = get(array_literal(self.words, "long"), _word_index(position))
            return word.bitwiseAND(_bit_mask(position)) != 0

        return forall(lit(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: int = 10
    ) -> BloomCascade:
        """Build a cascade that distinguishes ``members`` from the other keys in ``universe``.

        Both inputs must have a single non-null column, ``key``. The universe is read once, and only
        keys that pass the first filter are shuffled. Filters are collected to the driver, so the
        caller must bound the size of ``members``. The first filter is sized so that the second is
        expected to be no larger.
        """
        levels: list[BloomFilter] = []

        def add_level(keys: DataFrame, n_keys: int, bits: int) -> Column:
            first_seed = levels[-1].probes[-1] + 1 if levels else 0
            seeds = list(range(first_seed, first_seed + math.ceil(bits * math.log(2))))
            levels.append(BloomFilter.of(keys, n_keys * bits // 64 + 1, seeds))
            return levels[-1].passes(col("key"))

        with ScratchSpace(members.sparkSession) as scratch:
            level_keys = scratch.store(members.distinct())
            if not (n_members := level_keys.count()):
                return cls(levels)
            universe_ratio = (
                universe.agg(approx_count_distinct("key")).first()[0] / n_members
            )
            bits = max(
                bits_per_key, math.ceil(math.log(universe_ratio + 1) / math.log(2) ** 2)
            )
            positives = universe.filter(
                add_level(level_keys, n_members, bits)
            ).distinct()
            false_positives = scratch.store(positives.exceptAll(level_keys))
            while n_false_positives := false_positives.count():
                level_keys, false_positives = false_positives, level_keys.filter(
                    add_level(false_positives, n_false_positives, bits_per_key)
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership of a key in the universe, as decided by the first level to reject it."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
