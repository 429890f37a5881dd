"""Test banded edit distance and line deduplication against brute-force comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    raise_error,
    when,
)
from shopcensus.llm import (
    common_passages,
    edit_distance,
    line_dedup,
    queries,
    segment_join,
)
from shopcensus.llm.edit_distance import banded_distance
from shopcensus.llm.line_dedup import remove_duplicate_lines
from shopcensus.llm.packed_text import pack_text
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.plans import physical_plan, spark_settings

ALPHABET = "abé🔥 "


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_banded_distance_matches_levenshtein_within_limit(spark):
    rng, limits = random.Random(1), (0, 1, 2, 5, 30)
    texts = [
        "".join(rng.choices(ALPHABET[: 2 + n % 4], k=n % 9 * (1 + n % 17)))
        for n in range(1200)
    ]
    rows = [
        (text, apply_random_edits(rng, text, rng.randrange(9))) for text in texts
    ] + [(None, ""), ("", None)]
    distances = array(*(banded_distance(col("a"), col("b"), limit) for limit in limits))
    result_df = create_df(spark, rows, "a string, b string").select(
        F.levenshtein("a", "b"), distances
    )
    for exact, actual in result_df.collect():
        assert actual == [
            None if exact is None or exact > limit else exact for limit in limits
        ]


def test_banded_distance_supports_multi_word_bands(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(900))) for _ in range(300)]
    copies = (
        apply_random_edits(rng, text, rng.randrange(400))[rng.randrange(3) * 70 :]
        for text in texts
    )
    rows = list(zip(texts, copies))
    rows += [
        (text, text[shift:] + text[:shift])
        for text in texts[:20]
        for shift in (31, 32, 62, 63)
    ]
    pairs_df = create_df(spark, rows, "a string, b string").withColumn(
        "true", F.levenshtein("a", "b")
    )
    with_slack_df = pairs_df.withColumn("slack", explode(lit([-1, 0, 1, 500])))
    distance = banded_distance(col("a"), col("b"), col("true") + col("slack"))
    results = with_slack_df.select("true", "slack", distance).collect()
    assert all(
        actual == (None if slack < 0 else exact) for exact, slack, actual in results
    )
    assert max(exact for exact, _, _ in results) > 250


def test_banded_distance_finds_alignments_on_single_word_band_boundary(spark):
    rng = random.Random(7)
    characters = f"{ALPHABET}cdefgh\n\r\0\u2028"
    texts = [
        "".join(rng.choices(characters, k=length))
        for length in (186, 247, 248, 249, 400)
    ]
    rows = [
        (text, text[shift:] + "X" * shift) for text in texts for shift in (29, 30, 31)
    ]
    rows += [
        (text, "X" * shift + text + "Y") for text in texts for shift in (58, 59, 60, 61)
    ]
    rows += [
        (text, "X" + text + "Y" * shift) for text in texts for shift in (58, 59, 60, 61)
    ]
    rows += [("", ""), ("", "X" * 61), ("X" * 61, "Y" * 61)]
    limits = explode(lit([59, 60, 61, 62, 63]))
    pairs_df = create_df(spark, rows, "a string, b string").withColumn("most", limits)
    distance = banded_distance(col("a"), col("b"), col("most"))
    for exact, limit, actual in pairs_df.select(
        F.levenshtein("a", "b"), "most", distance
    ).collect():
        assert actual == (exact if exact <= limit else None)


def test_banded_distance_skips_identical_spans(spark, monkeypatch):
    def row_bits_failing_on_marker(rows):
        error = raise_error("a stretch without an edit was computed")
        return when(array_contains(rows, "#"), error).otherwise(original_row_bits(rows))

    original_row_bits = edit_distance._row_bits
    monkeypatch.setattr(edit_distance, "_row_bits", row_bits_failing_on_marker)
    shared_text = f"{prose('a', 100)}#{prose('b', 100)}"
    pairs_df = create_df(
        spark, [(f"1{shared_text}2", f"345{shared_text}6")], "a string, b string"
    )
    assert pairs_df.select(banded_distance(col("a"), col("b"), 50)).collect() == [(4,)]


def test_span_skipping_is_exact_for_sparse_edits_in_repetitive_text(spark):
    rng, rows = random.Random(11), []
    for period in [1, 2, 3, 7, 31, 61, 62, 63, 900] * 40:
        text = ("".join(rng.choices(ALPHABET, k=period)) * 900)[
            : rng.randrange(200, 900)
        ]
        pos = rng.randrange(len(text))
        num_deleted = rng.choice([0, 0, 5, 30, 55])
        rows.append(
            (
                apply_random_edits(rng, text, 3),
                apply_random_edits(rng, text[:pos] + text[pos + num_deleted :], 3),
            )
        )
    pairs_df = create_df(spark, rows, "a string, b string").withColumn(
        "true", F.levenshtein("a", "b")
    )
    with_slack_df = pairs_df.withColumn("slack", explode(lit([-1, 0, 1, 60])))
    distance = banded_distance(col("a"), col("b"), col("true") + col("slack"))
    for exact, slack, actual in with_slack_df.select(
        "true", "slack", distance
    ).collect():
        assert actual == (None if slack < 0 else exact)


def test_missing_chunks_bound_is_lower_bound_and_prunes_unrelated_texts(spark):
    rng = random.Random(8)
    texts = [prose(seed, rng.choice([3, 30, 400])) for seed in range(60)]
    rows = [
        (text, apply_random_edits(rng, text, rng.randrange(len(text) // 5 + 1)), True)
        for text in texts
    ]
    rows += [("kato " * repeats, "naru " * repeats, False) for repeats in (50, 600)]
    rows += [
        (prose("a", num_words), prose("b", num_words), False) for num_words in (50, 400)
    ]
    pairs_df = create_df(spark, rows, "a string, b string, related boolean")
    pairs_df = pairs_df.withColumn("most", floor(F.length("a") / 10))
    lower_bound = edit_distance._missing_chunks_bound(col("a"), col("b"), col("most"))
    results = pairs_df.select(
        lower_bound, F.levenshtein("a", "b"), "most", "related"
    ).collect()
    for bound, exact, limit, related in results:
        assert bound <= exact
        assert related or bound > limit


def test_missing_chunks_bound_only_matches_chunks_shifted_within_limit(spark):
    rng, rows = random.Random(10), []
    for length in (300, 2000, 12_000):
        text, limit = "".join(rng.choices(f"{ALPHABET}cdefgh", k=length)), length // 10
        shift, half = limit // 2, length // 2
        variants = [
            text[shift:] + "X" * shift,
            "X" * shift + text[:-shift],
            text[limit:],
            "X" * limit + text,
        ]
        rows += [(text, variant, limit, False) for variant in variants]
        rows.append((text, text[half:] + text[:half], limit, True))
    pairs_df = create_df(spark, rows, "a string, b string, most int, too_far boolean")
    lower_bound = edit_distance._missing_chunks_bound(col("a"), col("b"), col("most"))
    for bound, limit, exceeds_limit in pairs_df.select(
        lower_bound, "most", "too_far"
    ).collect():
        assert (bound > limit) == exceeds_limit


@pytest.mark.parametrize("per_edit", [10, 4])
def test_removes_only_near_duplicates_of_earlier_lines(spark, per_edit):
    rng = random.Random(2)
    bases = ["".join(rng.choices(ALPHABET, k=length)) for length in [*range(34)]]
    lines = [
        apply_random_edits(rng, rng.choice(bases), rng.randrange(5)) for _ in range(400)
    ]
    docs = {doc_id: lines[5 * doc_id : 5 * doc_id + 5] for doc_id in range(80)}

    def is_near_duplicate(left, right):
        max_edits = min(len(left), len(right)) // per_edit
        comparable = (
            left.strip() and right.strip() and abs(len(left) - len(right)) <= max_edits
        )
        return comparable and levenshtein(left, right) <= max_edits

    expected_removed = {
        divmod(n, 5)
        for n, line in enumerate(lines)
        if any(is_near_duplicate(line, earlier) for earlier in lines[:n])
    }
    rows = [
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in reversed(docs.items())
    ]
    result_df = remove_duplicate_lines(create_df(spark, rows), per_edit)
    rows_by_id = collect_by_id(result_df)
    removals = [
        (doc_id, *entry)
        for doc_id in docs
        for entry in rows_by_id[doc_id].removed_lines
    ]
    assert [entry[:2] for entry in removals] == sorted(expected_removed)
    assert {entry[-1] for entry in removals} >= {0, 1, 2}
    for doc_id, line_no, original_doc_id, original_line_no, edits in removals:
        assert (original_doc_id, original_line_no) < (doc_id, line_no)
        assert (
            levenshtein(docs[doc_id][line_no], docs[original_doc_id][original_line_no])
            == edits
        )
    for doc_id, doc_lines in docs.items():
        assert rows_by_id[doc_id].text == "\n".join(
            x for n, x in enumerate(doc_lines) if (doc_id, n) not in expected_removed
        )
    assert_no_python_udfs(result_df)


@pytest.fixture
def any_plan(request, monkeypatch):
    """Force all lines through the requested segment join strategy, in multiple passes and tasks."""
    original_leaders = line_dedup._leaders
    monkeypatch.setattr(
        line_dedup, "_leaders", lambda lines_df: original_leaders(lines_df).limit(0)
    )
    monkeypatch.setattr(segment_join, "_TASK_SEGMENTS", 2000)
    monkeypatch.setattr(segment_join, "_PASS_SEGMENTS", 1)
    monkeypatch.setattr(segment_join, "_MOST_PASSES", 2)
    if request.param == "shuffled substrings":
        monkeypatch.setattr(segment_join, "_MOST_SHARES", 0)
    if request.param == "cells":
        monkeypatch.setattr(segment_join, "_shares", lambda *_: 2)
    if request.param == "rare segments":
        stub_exprs = (
            "line",
            "1e9 AS holders",
            "true AS has_room",
            "bigint(NULL) AS group",
        )
        monkeypatch.setattr(
            line_dedup, "passage_holders", lambda df, _: df.selectExpr(*stub_exprs)
        )
    if request.param == "groups":
        monkeypatch.setattr(common_passages, "_SAMPLED_ONE_IN", 2)
        monkeypatch.setattr(common_passages, "_COMMON_LINES", 4)


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    counts, original_verify = [], line_dedup._verified

    def count_and_verify(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize("any_plan", ["cells", "rare segments"], indirect=True)
def test_finds_matches_with_only_one_unedited_segment(spark, any_plan):
    rng, lines = random.Random(5), []
    for _ in range(1500):
        line = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(10, 400))
        )
        line = rng.choice([line, line, (line[: rng.randint(9, 12)] * 50)[: len(line)]])
        num_edits, edit_ops = len(line) // 10, rng.choice(["i", "d", "s", "id", "ids"])
        num_edits -= ("d" in edit_ops) * (num_edits - len(line) // 11)
        width = len(line) / (num_edits + 1)
        # Edit every segment but one, then move up to three of the edits to the end of the line.
        positions = [
            int(width * (n + rng.random()))
            for n in rng.sample(range(num_edits + 1), num_edits)
        ]
        num_moved = min(rng.randrange(4), num_edits)
        positions = sorted(positions)[num_moved:] + [
            len(line) - 1 - 2 * n for n in range(num_moved)
        ]
        edited_chars = list(line)
        for pos in positions:
            edited_chars[pos] = {"i": line[pos] + "X", "d": "", "s": "X"}[
                rng.choice(edit_ops)
            ]
        lines += rng.sample([line, "".join(edited_chars)], 2)
    results = remove_duplicate_lines(create_df(spark, list(enumerate(lines)))).collect()
    assert sorted(row.doc_id for row in results if row.text) == list(range(0, 3000, 2))


@pytest.mark.parametrize(
    "per_edit, any_plan",
    [(10, "shuffled substrings"), (10, "groups"), (4, "cells"), (4, "rare segments")],
    indirect=["any_plan"],
)
def test_segment_join_matches_brute_force(spark, per_edit, any_plan):
    rng = random.Random(3)
    lengths = [*range(5, 100, 5), 128, 150, 200, 330, 360, 700]
    bases = rng.choices(["".join(rng.choices(ALPHABET, k=n)) for n in lengths], k=500)
    bases += [
        (phrase * 200)[: rng.randrange(150, 400)] for phrase in ["ab é ", "a🔥b"] * 25
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(2 + 3 * len(base) // per_edit // 2))
        for base in bases
    ]
    docs_df = create_df(spark, list(enumerate(lines)))
    pairs_df = docs_df.join(
        docs_df.toDF("other_id", "other"), expr("other_id < doc_id")
    )
    max_edits = least(F.length("text"), F.length("other")) / per_edit
    pairs_df = pairs_df.filter(F.abs(F.length("text") - F.length("other")) <= max_edits)
    matches_df = pairs_df.withColumn("edits", F.levenshtein("text", "other"))
    matches_df = matches_df.filter(col("edits") <= max_edits)
    expected = set(
        map(tuple, matches_df.select("doc_id", "other_id", "edits").collect())
    )

    result_df = remove_duplicate_lines(docs_df, per_edit)
    removals_df = result_df.select("doc_id", inline("removed_lines"))
    actual = set(
        map(tuple, removals_df.select("doc_id", "original_doc_id", "edits").collect())
    )
    assert actual <= expected
    assert {entry[0] for entry in actual} == {entry[0] for entry in expected}
    assert max(entry[2] for entry in actual) > 30
    assert_no_python_udfs(result_df)


def test_near_duplicates_with_many_edits_avoid_all_pairs_comparison(spark, verified):
    base = prose("base", 40)
    copies = [base[:90] + chr(0x4E00 + i) * 8 + base[90:] for i in range(1500)]
    result_df = remove_duplicate_lines(create_df(spark, list(enumerate(copies))))
    assert {row.text for row in result_df.collect()} == {"", copies[0]}
    assert sum(verified) == 1499


@pytest.mark.parametrize("form", ["{common}{own}", "{own}{common}"])
def test_unrelated_lines_with_common_passage_avoid_all_pairs_comparison(
    spark, verified, form
):
    rng = random.Random(6)
    common = prose("base", 12)[:42]
    unique_parts = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(4000)
    )
    lines = [form.format(common=common, own=part) for part in unique_parts]
    lines.append(f"X{lines[7][1:50]}XXX{lines[7][50:-1]}X")
    result_df = remove_duplicate_lines(create_df(spark, list(enumerate(lines))))
    assert [row.doc_id for row in result_df.collect() if not row.text] == [4000]
    assert sum(verified) < 2 * 4000


def test_handles_edge_case_rows(spark):
    long_line = prose("long", 30_000)
    many_lines = "\n".join(["Again."] * 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "first\nYes."),
        (None, "first"),
    ]
    rows += [
        (6, "Yet.\nYes."),
        (6, "Yet.\nYes."),
        (7, "shared\nleft"),
        (7, "shared\nright"),
    ]
    rows += [(8, long_line), (9, f"X{long_line[1:-1]}"), (10, many_lines)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "doc", "lines", "line", "place", "Removed_Lines"
    )
    results = remove_duplicate_lines(docs_df).collect()
    texts = {
        doc_id: [row.text for row in results if row.doc_id == doc_id]
        for doc_id, _ in rows
    }
    assert sorted(texts.pop(7)) in (
        ["left", "shared\nright"],
        ["right", "shared\nleft"],
    )
    assert texts == {
        **{
            1: [None],
            2: [""],
            3: ["\n \n"],
            4: ["\n \n"],
            5: ["Yes."],
            None: ["first"],
        },
        **{6: ["Yet.", "Yet."], 8: [long_line], 9: [""], 10: ["Again."]},
    }
    assert {(row.doc, row.lines, row["a.b"], row["_passing_0"]) for row in results} == {
        ("own",) * 4
    }
    assert remove_duplicate_lines(create_df(spark, [])).collect() == []


def test_large_line_groups_produce_few_candidate_pairs(spark, verified):
    base = prose("base", 12)
    near_duplicates = [base + chr(0x4E00 + i) for i in range(1500)]
    same_prefix_lines = [base + prose(seed, 30)[:80] for seed in range(1500)]
    result_df = remove_duplicate_lines(
        create_df(spark, list(enumerate(near_duplicates + same_prefix_lines)))
    )
    assert {row.text for row in result_df.collect()} == {
        "",
        near_duplicates[0],
        *same_prefix_lines,
    }
    assert 1499 <= sum(verified) < 3 * 3000


def test_enables_shuffle_cleanup_and_restores_session_config(spark, monkeypatch):
    def get_cleanup_setting():
        return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")

    def raise_with_setting(*_):
        raise InterruptedError(get_cleanup_setting())

    original_setting = get_cleanup_setting()
    monkeypatch.setattr(line_dedup, "materialize", raise_with_setting)
    with pytest.raises(InterruptedError, match="true"):
        remove_duplicate_lines(create_df(spark, [(1, "text")]))
    assert get_cleanup_setting() == original_setting


@pytest.mark.parametrize(
    "sweeps, join", [(2, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_large_cell_is_joined_in_batches_without_losing_matches(
    spark, monkeypatch, sweeps, join
):
    def record_plan_and_materialize(df, label):
        plans.append(physical_plan(df))
        return original_materialize(df, label)

    plans = []
    original_materialize = segment_join.materialize
    monkeypatch.setattr(segment_join, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(segment_join, "_shares", lambda *_: 2)
    monkeypatch.setattr(segment_join, "_MOST_SHARES", 1)
    monkeypatch.setattr(segment_join, "_MOST_SWEEPS", sweeps)
    rng = random.Random(9)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=25)) for _ in range(100)
    ]
    lines += [f"X{line[1:-1]}X" for line in lines]
    results = remove_duplicate_lines(create_df(spark, list(enumerate(lines)))).collect()
    assert sorted(row.doc_id for row in results if row.text) == list(range(100))
    assert [plan.count(f"{join} [task") for plan in plans if "Join [task" in plan] == [
        1,
        1,
    ]


@pytest.mark.parametrize("shares", [1, 2])
def test_generated_code_for_substring_keys_and_joins_stays_small(
    spark, monkeypatch, capsys, shares
):
    monkeypatch.setattr(segment_join, "_shares", lambda *_: shares)
    columns = (
        "doc_id line",
        "doc_id",
        "length(text) length",
        "text",
        "true seeks",
        "0L group",
    )
    lines_df = pack_text(
        create_df(spark, [(1, prose("base", 100)[:200])]).selectExpr(*columns)
    )
    lines_df = segment_join.materialize(lines_df, "words")
    bands = list(
        segment_join._plan_length_bands(
            lines_df.groupBy("length", "seeks").count().collect(), 10
        )
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with spark_settings(spark, settings):
        (batch_df,) = segment_join._probe_index(
            lines_df, segment_join._MinimalSegmentIndex(lines_df, 10), bands
        )
        batch_df.explain("codegen")
    stages = re.findall(r"maxMethodCodeSize:(\d+).*\n(.*)", capsys.readouterr().out)
    assert (
        max(
            int(size)
            for size, root_node in stages
            if " AS key#" in root_node or "other_key#" in root_node
        )
        < 3500
    )
    joins = re.findall(r"Join \[task.*", physical_plan(batch_df))
    assert len(joins) == shares
    assert not any("back_2" in join for join in joins)


def test_oversized_candidate_set_is_verified_in_batches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_VERIFIED_CHARS", 1)
    lines_df = spark.range(-5, 5).selectExpr("id AS line", "100 AS length")
    pairs_df = lines_df.selectExpr("line", "explode(array(7, 8)) AS other_line")
    batches = [
        [row.line for row in batch_df.collect()]
        for batch_df in line_dedup._split_pairs_by_line(pairs_df, lines_df)
    ]
    assert [sorted(batch) for batch in batches] == [
        [n - 5, n - 5, n, n] for n in range(5)
    ]


def test_materialized_batch_plans_are_released_before_later_batches_run(spark):
    def generate_batches():
        for i in range(4):
            alive_snapshots.append(
                [plan_ref.get() is not None for plan_ref in plan_refs]
            )
            batch_df = spark.range(1).selectExpr(
                "id line", "1L other_line", f"{i}L evidence"
            )
            plan_refs.append(spark._jvm.java.lang.ref.WeakReference(batch_df._jdf))
            yield batch_df

    plan_refs, alive_snapshots = [], []
    assert segment_join._stored(generate_batches()).collect() == [(0, 1, 6)]
    assert not alive_snapshots[-1][0]
