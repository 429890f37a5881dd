"""Bit-pack text into words of ten 6-bit character codes, so substrings need only arithmetic.

Different characters may share a code. Equal texts have equal codes, and the edit distance between
codes never exceeds that between the texts, so filtering on codes produces no false negatives.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    encode,
    explode,
    flatten,
    length,
    lit,
    position,
    repeat,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from shopcensus.functions.logic import let
from shopcensus.llm.edit_distance import common_prefix_length, low_bits_mask
from shopcensus.llm.frames import make_struct

WORD_CHARS = 10
# Text is treated as circular: this many words from its end are prepended to it.
LEAD_WORDS = 4
_BITS, _CHAR_BYTES, _ROW_WORDS = 6, 4, 3
# Bit offset of the code in a character's CRC32, chosen so all ASCII letters get distinct codes.
_CODE_START = 22
_PHRASE_CHARS = 20
_LANE_ONES_MASK = sum(1 << _BITS * lane for lane in range(WORD_CHARS))
_HIGH_BITS_MASK = _LANE_ONES_MASK << _BITS - 1
_LOW_BITS_MASK = _HIGH_BITS_MASK - _LANE_ONES_MASK


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _find_periodic_run(text: Column) -> Column:
    """Return the `period`, `start` and `stop` of a phrase repeating at the midpoint, or null."""
    middle = shiftright(length(text), 1)
    next_occurrence = (
        position(substring(text, middle + 1, _PHRASE_CHARS), text, middle + 2) - 1
    )

    def extend_run(repeat_pos: Column) -> Column:
        def match_length(pair: Column) -> Column:
            return common_prefix_length(pair[0], pair[1])

        before = array(*(reverse(F.left(text, pos)) for pos in (middle, repeat_pos)))
        after = array(*(substr(text, pos + 1) for pos in (middle, repeat_pos)))
        start = middle - let(before, match_length)
        stop = repeat_pos + let(after, match_length)
        return when(
            repeat_pos > 0,
            make_struct(period=repeat_pos - middle, start=start, stop=stop),
        )

    return let(next_occurrence, extend_run)


def pack_text(lines: DataFrame) -> DataFrame:
    """Replace `text` with its packed `words` and any `repetition`. The other columns form the key.

    Texts must be non-empty. A word's first character is in its lowest bits. Words are computed on
    exploded rows and re-aggregated, because Spark generates code for that but interprets
    higher-order array functions.
    """
    lines = lines.withColumn("repetition", _find_periodic_run(col("text")))
    key_cols = lines.drop("text").columns
    lead_chars = LEAD_WORDS * WORD_CHARS
    suffix = substring("text", -lead_chars, lead_chars)
    padding = substring(
        repeat(suffix, ceil(lead_chars / length(suffix))), -lead_chars, lead_chars
    )
    encoded = lines.select(
        *key_cols, encode(concat(padding, "text"), "UTF-32").alias("ring")
    )
    starts = sequence(
        lit(1), length("ring"), lit(_CHAR_BYTES * WORD_CHARS * _ROW_WORDS)
    )

    def encode_char(pos: int) -> Column:
        character = substring("ring", col("start") + pos * _CHAR_BYTES, _CHAR_BYTES)
        code = shiftright(crc32(character), _CODE_START).bitwiseAND(2**_BITS - 1)
        return shiftleft(code, pos % WORD_CHARS * _BITS)

    def pack_word(index: int) -> Column:
        return reduce(
            _bitwise_or,
            (encode_char(index * WORD_CHARS + lane) for lane in range(WORD_CHARS)),
        )

    words = array(*map(pack_word, range(_ROW_WORDS))).alias("words")
    chunks = encoded.withColumn("start", explode(starts)).select(
        *key_cols, "start", words
    )
    sorted_chunks = sort_array(collect_list(struct("start", "words")))
    return chunks.groupBy(*key_cols).agg(flatten(sorted_chunks["words"]).alias("words"))


def lane_mask(start: Column | int, stop: Column | int) -> Column:
    """Return a bit mask for a word's lanes from `start` (inclusive) to `stop` (exclusive)."""
    return low_bits_mask(lit(stop) * _BITS) - low_bits_mask(lit(start) * _BITS)


def splice_words(word: Column, next_word: Column, offset: Column | int) -> Column:
    """Extract the word that starts `offset` codes into two consecutive words."""
    low = call_function("shiftright", word, lit(offset * _BITS))
    high = call_function("shiftleft", next_word, lit((WORD_CHARS - offset) * _BITS))
    return low.bitwiseOR(high).bitwiseAND(2 ** (WORD_CHARS * _BITS) - 1)


def shifted_words(word: Column, max_shift: int) -> list[Column]:
    """Return the word shifted by every number of lanes up to `max_shift`, in both directions."""
    shifts = range(-max_shift, max_shift + 1)
    return [
        (shiftleft if shift > 0 else shiftright)(word, abs(shift) * _BITS)
        for shift in shifts
    ]


def count_unmatched_codes(
    word: Column, others: Iterable[Column], mask: Column
) -> Column:
    """Count the lanes in `mask` where `word` differs from every word in `others`.

    If `others` covers all shifts that the edit limit allows, each unmatched code costs one edit.
    """

    def flag_mismatches(other: Column) -> Column:
        difference = word.bitwiseXOR(other)
        return (difference.bitwiseAND(_LOW_BITS_MASK) + _LOW_BITS_MASK).bitwiseOR(
            difference
        )

    unmatched = reduce(
        lambda left, right: left.bitwiseAND(right), map(flag_mismatches, others), mask
    )
    return bit_count(unmatched.bitwiseAND(_HIGH_BITS_MASK))
