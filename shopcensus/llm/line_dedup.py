"""Remove exact and near-duplicate lines by edit distance, using only DataFrame operations.

Exact duplicates are found by hash. Each distinct line is then compared with the leaders of its
prefix and suffix buckets, which resolves large near-duplicate clusters without pairwise comparison.
The remaining lines search all lines through `segment_join`, except for those that `common_passages`
groups them with. Every pair is verified with the banded bit-parallel distance in `edit_distance`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shopcensus.functions.logic import let
from shopcensus.llm.common_passages import (
    passage_holders,
    find_candidate_pairs_in_groups,
)
from shopcensus.llm.edit_distance import banded_distance
from shopcensus.llm.frames import (
    document_key,
    large_plans,
    overflow_checks_disabled,
    make_struct,
    eager_shuffle_cleanup,
    temp_column_name,
    with_fields,
)
from shopcensus.llm.memory import release_plans
from shopcensus.llm.packed_text import pack_text
from shopcensus.llm.segment_join import find_candidate_matches
from shopcensus.operators.joins import (
    broadcast_if_small,
    lookup_join,
    repartition_for_compute,
    union_all,
)
from shopcensus.operators.membership import semi_join
from shopcensus.sources.scratch import materialize, materialize_result

_NON_BLANK_PATTERN = r"\S"
# Two 64-bit hashes identify a line's text. The segment join uses only the first as the line id.
_LINE_KEY = ("line", "line_check")
# Lines are bucketed by length (geometric bins of this ratio) and a prefix or suffix of this size.
_LENGTH_STEP, _END_CHARS = 1.07, 16
# Packing shuffles, so lines are packed in this many batches to bound disk usage.
_PACKED_PARTS = 3
# Each pair is shuffled with a text. A batch holds half of all text or this many characters,
# whichever is larger.
_VERIFIED_CHARS = 250_000_000


def _non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return the position (`place`), `text` and `length` of every non-blank line."""
    keyed_docs = with_fields(
        docs.select("doc_id", "text"), make_struct(doc=document_key())
    )
    lines = keyed_docs.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return lines.filter(col("text").rlike(_NON_BLANK_PATTERN)).select(
        struct("doc", "line_no").alias("place"), "text", length("text").alias("length")
    )


def _exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the `place` of each exact duplicate line, with its first occurrence as `original`."""
    hashes = xxhash64("text").alias("line"), xxhash64("length", "text").alias(
        "line_check"
    )
    occurrences = materialize(_non_blank_lines(docs).select("place", *hashes), "lines")
    agg_exprs = F.min("place").alias("original"), count("*").alias("copies")
    originals = occurrences.groupBy(*_LINE_KEY).agg(*agg_exprs).filter("copies > 1")
    duplicates = lookup_join(occurrences, originals, _LINE_KEY).filter(
        "place != original"
    )
    return duplicates.select("place", "original", lit(0).alias("edits"))


def _leaders(lines: DataFrame) -> DataFrame:
    """Pair each `line` with the leaders (`other_line`) of its prefix and suffix buckets.

    A bucket holds lines of similar length. Its leaders are its earliest and its most frequent line,
    since the others are likely variants of those. A leader's `evidence` is its occurrence count.
    """
    # Suffix length bins are offset by half a bin, so no boundary separates two lines in both.
    log_length = log(_LENGTH_STEP, "length")
    prefix_key = xxhash64(floor(log_length), substring("text", 1, _END_CHARS))
    suffix_key = xxhash64(
        floor(log_length + 0.5), substring("text", -_END_CHARS, _END_CHARS)
    )
    buckets = explode(array(prefix_key, suffix_key)).alias("bucket")
    members = lines.select("line", "place.doc.doc_id", "copies", buckets)
    members = materialize(members, "line-ends")
    bucket_stats = members.groupBy("bucket").agg(
        min_by("line", "doc_id").alias("first"),
        max_by("line", "copies").alias("commonest"),
        F.max("copies").alias("most_copies"),
        count("*").alias("size"),
    )
    leaders = bucket_stats.filter("size > 1").selectExpr(
        "bucket",
        "stack(2, first, 1L, if(most_copies > 1, commonest, first), most_copies) "
        "AS (other_line, evidence)",
    )
    leader_pairs = lookup_join(members, leaders, ["bucket"]).filter(
        "line != other_line"
    )
    return leader_pairs.groupBy("line", "other_line").agg(
        F.max("evidence").alias("evidence")
    )


def _first_match_within_distance(
    pairs: DataFrame, texts: DataFrame, distance: Column
) -> DataFrame:
    """Return each `line` and `place` with its earliest paired `original` within the edit limit."""
    other_texts = texts.selectExpr(
        "line other_line", "place original", "text original_text"
    )
    text_pairs = repartition_for_compute(
        lookup_join(pairs, other_texts, ["other_line"]), "line"
    ).join(repartition_for_compute(texts, "line"), "line")
    return (
        with_fields(text_pairs.filter("original < place"), make_struct(edits=distance))
        .filter("edits IS NOT NULL")
        .groupBy("line", "place")
        .agg(F.min(struct("original", "edits")).alias("match"))
        .select("line", "place", "match.*")
    )


def _split_pairs_by_line(pairs: DataFrame, lines: DataFrame) -> list[DataFrame]:
    """Split the pairs into batches by `line` to bound the disk used by each batch's texts."""
    line_stats = lines.select("line", "length").join(
        pairs.groupBy("line").count(), "line", "left"
    )
    total_chars, paired_chars = (
        line_stats.agg(F.sum("length"), expr("sum(length * count)")).fillna(0).first()
    )
    num_batches = 1 + paired_chars // max(total_chars // 2, _VERIFIED_CHARS)
    return [
        pairs.filter(pmod("line", lit(num_batches)) == i) for i in range(num_batches)
    ]


def _verified(pairs: DataFrame, lines: DataFrame, distance: Column) -> DataFrame:
    """Verify candidate pairs and return one match for each line that has any.

    The pair with the highest `evidence` is checked first, so most lines can skip their other pairs.
    """
    line_ids = pairs.select(
        explode(array("line", "other_line")).alias("line")
    ).distinct()
    texts = semi_join(
        lines.select("line", "place", "text"), materialize(line_ids, "ids"), ["line"]
    )
    texts = materialize(texts, "paired-lines")
    top_candidate = F.max(struct("evidence", "other_line"))["other_line"].alias(
        "other_line"
    )
    top_pairs = pairs.groupBy("line").agg(top_candidate)
    top_matches = materialize(
        _first_match_within_distance(top_pairs, texts, distance), "settled"
    )
    remaining_pairs = pairs.join(top_matches, "line", "left_anti")
    remaining_pairs = materialize(
        remaining_pairs.join(top_pairs, ["line", "other_line"], "left_anti"),
        "other-pairs",
    )
    batch_matches = [
        materialize(_first_match_within_distance(batch, texts, distance), "found")
        for batch in _split_pairs_by_line(remaining_pairs, lines)
    ]
    return union_all([top_matches, *batch_matches])


def _candidate_pairs(
    lines: DataFrame, leader_matches: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Pair each `line` that matched no leader with every `other_line` that may match it."""
    matched_lines = broadcast_if_small(
        leader_matches.selectExpr("line", "false AS seeks")
    )

    def add_search_flag(df: DataFrame) -> DataFrame:
        return df.join(matched_lines, "line", "left").fillna(True)

    def pack_batch(batch_index: int) -> DataFrame:
        batch = lines.filter(pmod("line", lit(_PACKED_PARTS)) == batch_index)
        words = add_search_flag(
            pack_text(batch.select("line", "place.doc.doc_id", "length", "text"))
        )
        # Sort by length so each join pass can skip other lengths using Parquet statistics.
        return materialize(words.sortWithinPartitions("length"), "words")

    release_plans(lines.sparkSession)
    packed = union_all(map(pack_batch, range(_PACKED_PARTS)))
    passage_lines = passage_holders(packed, chars_per_edit)
    members = passage_lines.select("line", "group").dropna()
    grouped = semi_join(lines, members, ["line"]).join(members, "line")
    grouped = materialize(add_search_flag(grouped), "grouped-lines")
    group_pairs = find_candidate_pairs_in_groups(grouped, chars_per_edit)
    return find_candidate_matches(packed, passage_lines, chars_per_edit).unionByName(
        group_pairs
    )


def _near_duplicates(docs: DataFrame, chars_per_edit: int) -> DataFrame:
    """Return the first occurrence of each line that matches an earlier, non-identical line."""
    spark = docs.sparkSession
    eligible_lines = _non_blank_lines(docs).filter(col("length") >= chars_per_edit)
    agg_exprs = F.min("place").alias("place"), count("*").alias("copies")
    lines = eligible_lines.groupBy(
        xxhash64("text").alias("line"), "length", "text"
    ).agg(*agg_exprs)
    lines = materialize(lines, "line-texts")
    text_cols = col("text"), col("original_text")
    distance = banded_distance(
        *text_cols, least(*map(length, text_cols)) / chars_per_edit
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        release_plans(spark)
        return materialize_result(
            spark, "matches", lambda: _verified(pairs, lines, distance)
        )

    leader_matches = verify_pairs(
        materialize_result(spark, "leaders", lambda: _leaders(lines))
    )
    pairs = materialize_result(
        spark, "pairs", lambda: _candidate_pairs(lines, leader_matches, chars_per_edit)
    )
    return leader_matches.unionByName(verify_pairs(pairs)).drop("line")


def _duplicates_by_document(docs: DataFrame, chars_per_edit: int) -> DataFrame:
    """Return each `doc` that has duplicate lines, with a sorted list of those lines."""
    duplicates = _near_duplicates(docs, chars_per_edit).unionByName(
        _exact_duplicates(docs)
    )
    entry = make_struct(
        line_no=col("place.line_no"),
        original_doc_id=col("original.doc.doc_id"),
        original_line_no=col("original.line_no"),
        edits=col("edits"),
    )
    return duplicates.groupBy("place.doc").agg(
        sort_array(collect_set(entry)).alias("lines")
    )


def remove_duplicate_lines(docs: DataFrame, chars_per_edit: int = 10) -> DataFrame:
    """Remove the lines of each `text` that match any earlier line, and add `removed_lines`.

    Two lines match if they differ by at most one edit per `chars_per_edit` characters of the
    shorter line, with no cap on length. Short lines such as "Yes." and "Yet." thus do not match.

    Lines are split on "\\n" and ordered by `doc_id`, then by zero-based line number. The earlier
    line may be in the same document and may itself be removed, so no two remaining lines match.
    Each `removed_lines` entry identifies the line, an earlier match and their edit distance.

    Blank lines and null or empty texts are always preserved. A text whose lines are all removed
    becomes empty. Null ids sort first, and documents that share an id are ordered by text hash.
    Rows with the same id and text count as one document and are edited identically. Empty input
    returns no rows. Other columns pass through, but an existing `removed_lines` is overwritten.
    """
    if chars_per_edit < 4:
        raise ValueError("chars_per_edit must be at least 4")
    spark = docs.sparkSession
    temp_col = temp_column_name(docs)
    with eager_shuffle_cleanup(spark), overflow_checks_disabled(spark), large_plans(
        spark
    ):
        doc_duplicates = materialize_result(
            spark, "repeats", lambda: _duplicates_by_document(docs, chars_per_edit)
        )
    release_plans(spark)
    duplicates = doc_duplicates.select(struct("*").alias(temp_col))
    removed = col(temp_col)["lines"]

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), removed["line_no"]
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    text = when(removed.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )
    return (
        docs.join(duplicates, document_key() == col(temp_col)["doc"], "left")
        .withColumns({"text": text, "removed_lines": coalesce(removed, array())})
        .drop(temp_col)
    )
