"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives
in the universe, the third the member keys that are false positives of the second, and so on until a
filter has no false positives. The first filter that rejects a key determines its membership. The
cascade uses a few bytes per member, regardless of key length and almost regardless of universe size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shopcensus.llm.frames import nested_literal
from shopcensus.sources.scratch import materialize, short_lived

_WORD_BITS = 64
# A false positive rate of 1/2 would minimize space, but each extra level costs a pass over the data.
_LATER_ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class _HashLayout:
    """Maps a key to word and bit positions for one level of the cascade."""

    level: int
    hashes: int
    words: int

    @classmethod
    def sized(cls, level: int, num_keys: int, error_rate: float) -> _HashLayout:
        num_hashes = ceil(-log2(error_rate))
        return cls(level, num_hashes, ceil(num_keys * num_hashes / log(2) / _WORD_BITS))

    def hash_numbers(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def word(self, key: Column, seed: Column) -> Column:
        return pmod(xxhash64(lit(self.level), seed, key), lit(self.words)).cast("int")

    def bit(self, key: Column, seed: Column) -> Column:
        return pmod(xxhash64(lit(self.level), -seed, key), lit(_WORD_BITS)).cast("int")


@dataclass(frozen=True, eq=False)
class _BloomFilter:
    shape: _HashLayout
    words: Column

    @classmethod
    def holding(cls, keys_df: DataFrame, layout: _HashLayout) -> _BloomFilter:
        key, seed = col("key"), col("number")
        bitmask = call_function("shiftleft", lit(1).cast("long"), layout.bit(key, seed))
        seeded_df = keys_df.withColumn("number", explode(layout.hash_numbers()))
        word_bits = dict(
            seeded_df.groupBy(layout.word(key, seed)).agg(bit_or(bitmask)).collect()
        )
        return cls(
            layout,
            nested_literal(
                [word_bits.get(i, 0) for i in range(layout.words)], "array<long>"
            ),
        )

    def admits(self, key: Column) -> Column:
        def is_bit_set(seed: Column) -> Column:
            word = self.words[self.shape.word(key, seed)]
            return getbit(word, self.shape.bit(key, seed)) == 1

        return forall(self.shape.hash_numbers(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: tuple[_BloomFilter, ...]

    @classmethod
    def build(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = 2**24
    ) -> BloomCascade:
        """Build a cascade that distinguishes the keys in `members_df` from the rest of `universe_df`.

        Both inputs need a `key` column; nulls and duplicates are ignored. The universe is scanned
        twice and only its false positives are shuffled. The filters are serialized with the tasks,
        so a cascade that needs more than `max_bytes` (a few million keys) raises a ValueError.
        """
        members_df, universe_df = (
            df.select("key").dropna() for df in (members_df, universe_df)
        )
        levels: list[_BloomFilter] = []

        def add_level(keys_df: DataFrame, num_keys: int, error_rate: float) -> Column:
            layout = _HashLayout.sized(len(levels), num_keys, error_rate)
            total_words = layout.words + sum(level.shape.words for level in levels)
            if total_words * _WORD_BITS > 8 * max_bytes:
                raise ValueError(
                    f"the cascade needs more than {max_bytes} bytes: split the list"
                )
            levels.append(_BloomFilter.holding(keys_df, layout))
            return levels[-1].admits(col("key"))

        if not (num_keys := members_df.count()):
            return cls(())
        # At this error rate, the first filter has about as many false positives as it has keys.
        universe_size = universe_df.agg(approx_count_distinct("key")).first()[0]
        positives_df = universe_df.filter(
            add_level(members_df, num_keys, num_keys / max(universe_size, 2 * num_keys))
        )
        labeled_df = members_df.withColumn("listed", lit(True)).unionByName(
            positives_df.withColumn("listed", lit(False))
        )
        with short_lived(members_df.sparkSession):
            deduplicated_df = labeled_df.groupBy("key").agg(
                F.max("listed").alias("listed")
            )
            unresolved_df = materialize(deduplicated_df, "keys")
            is_false_positive = ~col("listed")
            while num_keys := unresolved_df.filter(is_false_positive).count():
                might_contain = add_level(
                    unresolved_df.filter(is_false_positive), num_keys, _LATER_ERROR_RATE
                )
                unresolved_df, is_false_positive = (
                    unresolved_df.filter(might_contain),
                    ~is_false_positive,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for member and universe keys, and false for null."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return key.isNotNull() & is_member
