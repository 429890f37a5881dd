"""Audit what each document filter removes, and how that depends on the filter order.

A filter that runs late is credited only with documents that passed the earlier ones. So all filters
are evaluated on every document, and documents are counted by their bitmask of failed filters. These
few counts are additive over any partitioning of the corpus and determine the result of every order.
"""

from collections.abc import Mapping
from itertools import accumulate, permutations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from shopcensus.llm.counting_bloom import RepeatScreen
from shopcensus.llm.frames import nested_literal
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize, materialize_result

# The exact-duplicate filter: a document fails if one with a smaller id has the same text.
DUPLICATE_FILTER = "E"
_MAX_FILTERS = 7


def text_filters() -> dict[str, Column]:
    """Return failure conditions on `text`: A short, B repetitive, C excess uppercase, D markup."""
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    return {
        "A": size(words) < 100,
        "B": size(array_distinct(words)).cast("long") * 100
        < size(words).cast("long") * 80,
        "C": regexp_count("text", lit("[A-Z]")).cast("long") * 10 > length("text"),
        "D": col("text").rlike(r"[#$%&*|]"),
    }


def _fingerprint() -> Column:
    return xxhash64("text").alias("fingerprint")


def _flag_duplicates(
    masks_df: DataFrame, texts_df: DataFrame, duplicate_bit: int
) -> DataFrame:
    """Set `duplicate_bit` in the `mask` of each document whose text also occurs with a smaller id.

    Only candidate duplicates shuffle their text, and each task sends each distinct text once. The
    id is part of the key for the join back, so even a text shared by most documents is no hot key.
    """
    screen = RepeatScreen.of(masks_df)
    candidates_df = screen.marked(
        texts_df.select("doc_id", "text", _fingerprint())
    ).filter("may_repeat")
    min_ids_df = candidates_df.groupBy("fingerprint", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    min_ids_df = min_ids_df.select(
        "fingerprint", "doc_id", lit(True).alias("is_first")
    ).distinct()
    marked_df = screen.marked(masks_df)
    is_candidate = col("may_repeat") & isnotnull("doc_id")
    joined_df = lookup_join(
        marked_df.filter(is_candidate), min_ids_df, ["fingerprint", "doc_id"]
    )
    mask = col("mask") + when(isnull("is_first"), duplicate_bit).otherwise(0)
    return marked_df.filter(~is_candidate).unionByName(
        joined_df.withColumn("mask", mask).drop("is_first")
    )


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    part: str = "lang",
) -> DataFrame:
    """Count all `documents`, and the `good` and `toxic` ones, per `part` and failed-filter `mask`.

    Filters are assigned mask bits from the lowest up, and `DUPLICATE_FILTER` takes the next bit.
    """
    texts_df = docs.withColumn("text", coalesce("text", lit("")))
    failure_bits = (
        when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    part_col = coalesce(col(part).cast("string"), lit("")).alias("part")
    masks_df = texts_df.select(
        "doc_id", part_col, sum(failure_bits, lit(0)).alias("mask"), _fingerprint()
    )
    label_aggs = bool_or(col("quality") == 1), bool_or(col("toxic") == 1)
    doc_labels_df = (
        labels.filter(isnotnull("doc_id")).groupBy("doc_id").agg(*label_aggs)
    )

    def compute_counts() -> DataFrame:
        flagged_df = _flag_duplicates(
            materialize(masks_df, "failures"), texts_df, 1 << len(filters)
        )
        return (
            lookup_join(
                flagged_df,
                doc_labels_df.toDF("doc_id", "is_good", "is_toxic"),
                ["doc_id"],
            )
            .groupBy("part", "mask")
            .agg(
                count("*").alias("documents"),
                count_if("is_good").alias("good"),
                count_if("is_toxic").alias("toxic"),
            )
        )

    return materialize_result(docs.sparkSession, "failure-counts", compute_counts)


def _steps(letters: str) -> Column:
    """List every step of every filter order, with its `own` bit and the mask of `earlier` filters."""
    steps = []
    for order in map("".join, permutations(letters)):
        bits = [1 << letters.index(letter) for letter in order]
        for step, (filter_bit, earlier_mask) in enumerate(
            zip(bits, accumulate(bits, or_, initial=0)), 1
        ):
            steps.append(
                {
                    "filter_order": order,
                    "step": step,
                    "own": filter_bit,
                    "earlier": earlier_mask,
                }
            )
    return nested_literal(
        steps, "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    )


def build_filter_order_report(counts_df: DataFrame, letters: str) -> DataFrame:
    """Build the `audit_filters` report from `failure_counts`, with `letters` naming the mask bits."""
    fails, failed_earlier = (
        col("mask").bitwiseAND(col(name)) != 0 for name in ("own", "earlier")
    )

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    steps_df = counts_df.select("*", inline(_steps(letters)))
    report_df = steps_df.groupBy("part", "filter_order", "step", "own").agg(
        sum_if(~fails & ~failed_earlier).alias("kept"),
        sum_if(fails & ~failed_earlier).alias("removed"),
        sum_if(fails & failed_earlier).alias("redundant"),
        sum_if(col("mask") == col("own")).alias("unique_fails"),
        sum_if(fails & ~failed_earlier, "good").alias("good_lost"),
        sum_if(fails & ~failed_earlier, "toxic").alias("toxic_lost"),
    )
    total_removed = F.sum("removed").over(Window.partitionBy("part", "own"))
    return report_df.withColumn("shapley", total_removed).drop("own")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    part: str = "lang",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, including zero counts.

    `filters` maps each letter to the condition under which a document fails, and defaults to
    `text_filters`. `DUPLICATE_FILTER` is always added; it compares all documents, removed or not.

    The counts are `kept` (remaining after the step), `removed` (dropped by it), `redundant` (fail
    its filter but were dropped earlier) and `unique_fails` (fail only its filter). `good_lost` and
    `toxic_lost` count removed documents whose `labels` have a `quality` or `toxic` of 1. `shapley`
    is the filter's removals summed over all orders: its Shapley value times the number of orders.

    A null text or part is treated as empty, and a null condition passes. Identical rows are each
    counted but are not duplicates of each other, since neither id is smaller. A null id is neither
    smaller nor larger than any other, and has no label. If a document has several labels, any one
    match is enough. Empty input returns no rows. Columns that no filter references are ignored.
    """
    filters = text_filters() if filters is None else filters
    letters = "".join([*filters, DUPLICATE_FILTER])
    if not len(set(letters)) == len(letters) == len(filters) + 1 <= _MAX_FILTERS:
        raise ValueError(
            f"need under {_MAX_FILTERS} filters, each a letter other than {DUPLICATE_FILTER}"
        )
    return build_filter_order_report(
        failure_counts(docs, labels, filters, part), letters
    )
