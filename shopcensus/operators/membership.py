"""Telling exactly which rows have a key of another table, without shuffling those rows.

A join moves both sides whole as soon as one is too large to broadcast. Here a Bloom filter of the
keys is broadcast instead. Its few false hits are found by joining the key columns alone, and are
broadcast too. Only if even those are too many are the rows shuffled. Null matches null.

This runs jobs that read both sides, so they should be cheap to scan and give the same rows again.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shopcensus.operators.joins import broadcast_if_small
from shopcensus.sources.scratch import materialize

# The constants below shape the plan. No result depends on them.
_MOST_LISTED_KEYS = 100_000
_BITS_PER_KEY, _BITS_SET = 24, 6
# So many blocks of so many words make a filter of 64 MB.
_MOST_BLOCKS, _BLOCK_WORDS = 2**19, 16


def _with_exact_membership(
    rows: DataFrame, key: Column, listed: DataFrame
) -> DataFrame:
    """Add whether each row's key is `_listed` among the distinct values of `_key`."""
    joined = rows.join(
        listed.withColumn("_listed", lit(True)), key == col("_key"), "left"
    )
    return joined.withColumn("_listed", isnotnull("_listed")).drop("_key")


def _with_approx_membership(
    rows: DataFrame, key: Column, wanted: DataFrame, size: int
) -> DataFrame:
    """Add `_possible`, which holds for all `size` wanted values of `_key` and for few others."""
    blocks = min(ceil(size * _BITS_PER_KEY / (64 * _BLOCK_WORDS)), _MOST_BLOCKS)
    hashed = col("_hash")
    one = lit(1).cast("long")
    places = (
        shiftright(hashed, 6 * n).bitwiseAND(63).cast("int") for n in range(_BITS_SET)
    )
    bits = (call_function("shiftleft", one, place) for place in places)
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    word = pmod(shiftright(hashed, 6 * _BITS_SET), lit(_BLOCK_WORDS)).cast("int")
    block = pmod(xxhash64(hashed), lit(blocks))

    entries = wanted.select(xxhash64("_key").alias("_hash"))
    entries = entries.select(
        block.alias("_block"), word.alias("word"), mask.alias("mask")
    )
    words = array(
        *(expr(f"bit_or(if(word = {n}, mask, 0))") for n in range(_BLOCK_WORDS))
    )
    bloom = materialize(
        entries.groupBy("_block").agg(words.alias("_words")), "key-filter"
    )
    return (
        rows.withColumn("_hash", xxhash64(key))
        .join(broadcast(bloom), block == col("_block"), "left")
        .withColumn("_possible", get("_words", word).bitwiseAND(mask).eqNullSafe(mask))
        .drop("_hash", "_block", "_words")
    )


def _common_key_struct(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> Column:
    # Equal values hash alike only if they have one type.
    shared = rows.select(*keys).union(other.select(*keys)).schema
    return struct(*(col(own.name).cast(own.dataType).alias(own.name) for own in shared))


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs in `other`, and those whose key does not."""
    key = _common_key_struct(rows, other, keys)
    wanted = other.select(key.alias("_key"))
    if (size := wanted.count()) <= _MOST_LISTED_KEYS:
        marked, occurs = _with_exact_membership(
            rows, key, broadcast(wanted.distinct())
        ), col("_listed")
    else:
        filtered = _with_approx_membership(rows, key, wanted, size)
        hits = filtered.filter("_possible").select(
            key.alias("_key"), lit(False).alias("wanted")
        )
        both = hits.union(wanted.withColumn("wanted", lit(True)))
        false_hits = (
            both.groupBy("_key")
            .agg(F.max("wanted").alias("wanted"))
            .filter("NOT wanted")
        )
        false_hits = broadcast_if_small(
            materialize(false_hits.select("_key"), "false-hits")
        )
        marked = _with_exact_membership(filtered, key, false_hits)
        occurs = expr("_possible AND NOT _listed")
    found, missing = (
        marked.filter(own).drop("_possible", "_listed") for own in (occurs, ~occurs)
    )
    return found, missing


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key occurs in `other`, left where they lie."""
    return split_by_keys(rows, other, keys)[0]


def approx_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows of `among_keys` and those of the false hits: a key has all its rows or none.

    Neither the rows nor their keys are shuffled, however many they are.
    """
    key = _common_key_struct(rows, other, keys)
    wanted = other.select(key.alias("_key"))
    if (size := wanted.count()) <= _MOST_LISTED_KEYS:
        return semi_join(rows, other, keys)
    return (
        _with_approx_membership(rows, key, wanted, size)
        .filter("_possible")
        .drop("_possible")
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key does not occur in `other`, left where they lie."""
    return split_by_keys(rows, other, keys)[1]
