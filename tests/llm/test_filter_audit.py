"""Test the filter audit against applying the filters in every order to synthetic documents."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length, lit, when, xxhash64

from shopcensus.llm import counting_bloom, filter_audit, queries
from shopcensus.llm.counting_bloom import RepeatScreen
from shopcensus.llm.filter_audit import audit_filters
from tests.compare import assert_same_rows, run_sql_definition
from tests.llm.corpus import create_df, prose, with_conflicting_columns

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and None not in (other_id, doc_id)
    ]
    failure_flags = [
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        set(text) & set("#$%&*|"),
        any(other_id < doc_id for other_id in same_text_ids),
    ]
    return {filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed}


def audit_filters_brute_force(docs, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    for partition in {lang or "" for _, _, lang in docs}:
        doc_failures = [
            (n, failures(n, text or "", docs))
            for n, text, lang in docs
            if (lang or "") == partition
        ]
        rows, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_failures
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                failure_sets = [
                    failed for _, failed in doc_failures if filter_id in failed
                ]
                counts = (
                    len(remaining),
                    len(removed_ids),
                    len(failure_sets) - len(removed_ids),
                    failure_sets.count({filter_id}),
                )
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                rows.append(
                    (filter_id, (partition, order, step, *counts, *removed_by_label))
                )
                shapley[filter_id] += len(removed_ids)
        yield from ((*row, shapley[filter_id]) for filter_id, row in rows)


@pytest.mark.parametrize(
    "slots, doubted", [(2**21, 0.01), (64, 1)], ids=["whole", "folded"]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, slots, doubted
):
    monkeypatch.setattr(counting_bloom, "_SHARD_BLOCKS", 4096)
    value = when(col("id") >= 41_000, 0).otherwise(col("id") % 40_000).alias("value")
    df = spark.range(60_000, numPartitions=5).select(value)
    df = df.withColumn("fingerprint", xxhash64("value"))
    bloom_filter = RepeatScreen.of(df, slots)
    candidates = set(
        bloom_filter.marked(df).filter("may_repeat").toArrow()["value"].to_pylist()
    )
    assert candidates >= set(range(1000))
    assert len(candidates) - 1000 <= doubted * 39_000
    assert bloom_filter.folded.count() <= slots


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["real fingerprints", "colliding ones"]
)
def test_audit_matches_brute_force_for_every_filter_order(
    spark, monkeypatch, colliding
):
    if colliding:
        length_fingerprint = xxhash64(length("text") % 3).alias("fingerprint")
        monkeypatch.setattr(filter_audit, "_fingerprint", lambda: length_fingerprint)
    rng = random.Random(1)

    def generate_text(index):
        words = [
            f"w{index}x{i % rng.choice([60, 200])}" for i in range(rng.randint(97, 130))
        ]
        return rng.choice([str, str.upper])(" ".join(words)) + rng.choice(
            ["", "", "|", " 5%"]
        )

    boundary_texts = [
        " ".join(f"w{i % num_distinct}" for i in range(100))
        for num_distinct in (79, 80)
    ]
    boundary_texts += ["A🔥🔥🔥🔥🔥🔥🔥🔥", "A🔥🔥🔥🔥🔥🔥🔥🔥É", "a a\x0bb\x0cb b"]
    texts = [None, "", " \n", *boundary_texts, *map(generate_text, range(150))]
    texts += [*rng.choices(texts, k=60), *[texts[20]] * 100, prose("long", 200_000)]
    ids = rng.sample(range(-50, 1000), len(texts))
    docs = [
        (n, text, rng.choice(["aa", "bb", "", None])) for n, text in zip(ids, texts)
    ]
    docs += [docs[30], (None, texts[31], "aa"), (ids[32], "another text", "rare")]
    labels = [
        (n, *rng.choices([0, 1, None], k=2)) for n in [None, 5000, *ids[::2], *ids[::5]]
    ]
    conflicting_names = (
        "part",
        "mask",
        "step",
        "fingerprint",
        "slot",
        "twice",
        "toxic",
    )
    audit_df = audit_filters(
        with_conflicting_columns(create_df(spark, docs, DOCUMENTS), *conflicting_names),
        with_conflicting_columns(
            create_df(spark, labels, LABELS), "text", "lang", "mask"
        ),
    )
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        audit_filters_brute_force(docs, labels)
    )


def test_handles_custom_filters_and_empty_inputs(spark):
    docs_df = create_df(spark, [(1, "a", "x"), (2, "a", None)], DOCUMENTS)
    empty_labels_df = create_df(spark, [], LABELS)
    audit_df = audit_filters(
        docs_df, empty_labels_df, {"X": col("lang") == "x"}, part="text"
    )
    assert sorted(row[:5] for row in audit_df.collect()) == [
        *[("a", "EX", 1, 1, 1), ("a", "EX", 2, 0, 1)],
        *[("a", "XE", 1, 1, 1), ("a", "XE", 2, 0, 1)],
    ]
    assert (
        audit_filters(create_df(spark, [], DOCUMENTS), empty_labels_df).collect() == []
    )
    with pytest.raises(ValueError, match="other than E"):
        audit_filters(docs_df, empty_labels_df, {"E": lit(True)})


def test_query_matches_sql_definition(spark, small):
    expected = run_sql_definition("filter_interactions", small)
    assert expected.num_rows >= 600
    assert_same_rows(queries.filter_interactions(spark, small), expected)
