"""Skew handling for lines that share a common passage, whose segments would become hot join keys.

A line with enough other text can be indexed on that text instead. If a line consists mostly of the
passage, no segment distinguishes it from its group. Such lines are compared directly in a salted
join of small blocks, filtered by a lower bound on the edit distance. The cost is still quadratic in
the group size, but it is distributed across all tasks and no pairs are shuffled.

Common passages are detected from a sample. Sampling affects how a pair is found, but never recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    log,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from shopcensus.llm.edit_distance import distance_lower_bound
from shopcensus.llm.packed_text import LEAD_WORDS, WORD_CHARS, splice_words
from shopcensus.operators.joins import (
    broadcast_if_small,
    compact_small_table,
    lookup_join,
    repartition_for_compute,
)
from shopcensus.sources.scratch import materialize

_PASSAGE_CHARS = 2 * WORD_CHARS
_COMMON_LINES, _SAMPLED_ONE_IN = 128, 16
# Number of evenly spaced passages used to estimate what fraction of a line is common text.
_SPOTS = 16
_BLOCK_LINES = 128


def _extract_passages(lines_df: DataFrame, every: Column) -> DataFrame:
    """Explode each `line` into `passage` hashes, using a stride of `every` characters."""
    start_offsets = sequence(lit(0), col("length") - _PASSAGE_CHARS, every)
    word_index = (col("at") / WORD_CHARS).cast("int") + LEAD_WORDS

    def get_word(word_offset: int) -> Column:
        adjacent_words = (
            zeroifnull(get("words", word_index + word_offset + i)) for i in (0, 1)
        )
        return splice_words(*adjacent_words, col("at") % WORD_CHARS)

    exploded_df = lines_df.filter(col("length") >= _PASSAGE_CHARS).withColumn(
        "at", explode(start_offsets)
    )
    return exploded_df.withColumn("passage", xxhash64(get_word(0), get_word(1)))


def passage_holders(lines_df: DataFrame, chars_per_edit: int) -> DataFrame:
    """Find the packed lines that contain common passages.

    `holders` estimates how many lines share those passages. `has_room` is true if the line's other
    text fits all of its segments at half width. Otherwise the line is assigned a `group`: the
    smallest ID among the sampled lines that contain one of its passages at any position.
    """
    sample_df = lines_df.filter(pmod("line", lit(_SAMPLED_ONE_IN)) == 0)
    sample_df = materialize(
        sample_df.select("line", "length", "words", "repetition"), "sampled-lines"
    )
    aligned_passages_df = _extract_passages(sample_df, lit(WORD_CHARS)).select(
        "line", "passage"
    )
    counts_df = (
        aligned_passages_df.repartition("passage").distinct().groupBy("passage").count()
    )
    common_df = counts_df.filter(col("count") * _SAMPLED_ONE_IN >= _COMMON_LINES)
    common_df = broadcast_if_small(
        materialize(compact_small_table(common_df), "common")
    )
    repeat_range_sql = (
        f"repetition.start + repetition.period AND repetition.stop - {_PASSAGE_CHARS}"
    )
    all_passages_df = _extract_passages(sample_df, lit(1)).filter(
        f"(at BETWEEN {repeat_range_sql}) IS NOT TRUE"
    )
    occurrences_df = lookup_join(all_passages_df, common_df, ["passage"], "left_semi")
    groups_df = (
        occurrences_df.groupBy("passage")
        .agg(F.min("line").alias("group"))
        .join(common_df, "passage")
    )
    groups_df = broadcast_if_small(
        materialize(compact_small_table(groups_df), "common")
    )

    stride = ceil(col("length") / (_SPOTS * WORD_CHARS)).cast("int") * WORD_CHARS
    remaining_chars = col("length") - count("*") * stride - WORD_CHARS
    num_segments = floor(col("length") / chars_per_edit) + 1
    has_room = remaining_chars >= num_segments * (chars_per_edit // 2)
    matched_df = lookup_join(
        _extract_passages(lines_df, stride).drop("words"),
        groups_df,
        ["passage"],
        "inner",
    )
    line_stats_df = matched_df.groupBy("line", "length").agg(
        (F.max("count") * _SAMPLED_ONE_IN).alias("holders"),
        has_room.alias("has_room"),
        when(~has_room, F.min("group")).alias("group"),
    )
    return materialize(
        compact_small_table(line_stats_df.drop("length")), "passage-holders"
    )


def find_candidate_pairs_in_groups(
    lines_df: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Pair each `line` where `seeks` is true with every earlier candidate `other_line` in its `group`.

    The input also needs `place`, `length` and `text` columns. `evidence` is higher for pairs of
    similar length.
    """
    # Matching lines fall into the same or adjacent length buckets.
    bucket = floor(log(1 + 1.01 / chars_per_edit, "length"))
    lines_df = lines_df.withColumn("step", bucket)
    join_keys = ["group", "step", "salt"]
    salt_counts_df = lines_df.groupBy("group", "step").agg(
        ceil(count("*") / _BLOCK_LINES).alias("salts")
    )
    salted_df = lookup_join(lines_df, salt_counts_df, ["group", "step"]).withColumn(
        "salt", pmod("line", "salts")
    )
    other_cols = (
        col(name).alias(f"other_{name}") for name in ("line", "place", "length", "text")
    )
    probe_df = lines_df.filter("seeks").withColumn(
        "step", explode(sequence(bucket - 1, bucket + 1))
    )
    probe_df = lookup_join(probe_df, salt_counts_df, ["group", "step"])
    probe_df = probe_df.withColumn("salt", explode(expr("sequence(0L, salts - 1)")))
    max_distance = least("length", "other_length") / chars_per_edit
    is_candidate = distance_lower_bound(
        col("text"), col("other_text"), max_distance
    ).isNotNull()
    return (
        repartition_for_compute(probe_df, *join_keys)
        .join(
            repartition_for_compute(
                salted_df.select(*join_keys, *other_cols), *join_keys
            ),
            join_keys,
        )
        .filter(expr("other_place < place") & is_candidate)
        .selectExpr("line", "other_line", "-abs(length - other_length) AS evidence")
    )
