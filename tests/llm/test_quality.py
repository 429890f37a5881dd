"""Test word counts against their SQL definition and compression-ratio limits on synthetic text."""

import base64
import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest
import zstandard

from shopcensus.llm import queries
from shopcensus.llm.quality import QualityRules, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, create_df, prose, with_conflicting_columns

WORD_COUNTS_SQL = (files("shopcensus.llm") / "sql" / "word_counts.sql").read_text()


def make_multilingual_text(seed, num_words):
    return " ".join(
        prose((seed, n), 5, ("aa", "bb", "cc")[n % 3]) for n in range(num_words // 5)
    )


def make_noise_text(num_words):
    """Return space-separated words made of Base85-encoded random bytes."""
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(num_words)
    )


def counter(num_words):
    return " ".join(f"item-number-{i:09d}" for i in range(num_words))


def test_word_counts_match_sql_definition(spark, small):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "b\n",
        "é🔥 ",
        "#$ ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\xa0",
        "\r",
        "<|>",
        "*%& ",
    ]
    rows = [
        (-n, "".join(rng.choices(fragments[: 2 + n % 12], k=n % 70)))
        for n in range(1, 300)
    ]
    rows += [(None, None), (-300, ""), (-301, "x y " * 3), (-301, "x y " * 3)]
    docs_df = create_df(spark, rows).union(
        queries.read_table(spark, small, "documents").select("doc_id", "text")
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = pa.table(conn.sql(WORD_COUNTS_SQL))
    assert_same_rows(evaluate_quality(docs_df).select(expected.column_names), expected)


def test_reports_rejection_reason_for_each_failed_rule(spark):
    cases = [
        (None, "few_words"),
        ("", "few_words"),
        ("one two three four five six seven eight nine", "few_words"),
        ("a b c d e f g h i j", None),
        ("a b c d e " + make_multilingual_text(0, 40) + " a b c d e", None),
        ("a b c d e " + make_multilingual_text(0, 35) + " a b c d e", "repeated_words"),
        *(
            (make_multilingual_text(num_words, num_words), None)
            for num_words in (20, 200, 2000, 300_000)
        ),
        (counter(300), "repetitive"),
        (make_noise_text(100), "incompressible"),
        (counter(300) + " " + make_noise_text(250), "repetitive_chunks"),
        (
            make_multilingual_text(1, 1000) + " " + make_noise_text(200),
            "incompressible_chunks",
        ),
    ]
    docs_df = create_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    rows_by_id = collect_by_id(
        evaluate_quality(
            with_conflicting_columns(docs_df, "Ratio", "kept", "reason", "source")
        )
    )
    assert [rows_by_id[doc_id].reason for doc_id in range(len(cases))] == [
        reason for _, reason in cases
    ]
    for row in rows_by_id.values():
        raw = (row.text or "").encode()
        assert (row.kept, row.source) == (row.reason is None, "own")
        assert row.ratio == (
            len(zstandard.compress(raw, 3)) / len(raw) if raw else None
        )
        assert row.n_chunks == (-(-len(raw) // 1024) if len(raw) >= 1024 else 0)


def test_ratio_limits_depend_on_text_length():
    lower, upper = QualityRules().limits([1, 1024, 2048, 10**9])
    assert lower == pytest.approx([0.70, 0.33, 0.31, 0.18])
    assert upper == pytest.approx([float("inf"), 0.68, 0.65, 0.54])


def test_ratio_limits_are_inclusive_and_empty_input_returns_no_rows(spark):
    text = prose(1)
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    assert (
        evaluate_quality(
            create_df(spark, [(1, text)]), QualityRules(bands=((1, ratio, ratio),))
        )
        .first()
        .kept
    )
    assert evaluate_quality(create_df(spark, [])).collect() == []
