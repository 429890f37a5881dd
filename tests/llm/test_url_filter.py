"""Test Bloom cascade membership and URL verdicts against Python references, using synthetic URLs."""

import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shopcensus.llm.bloom_cascade import BloomCascade
from shopcensus.llm.url_filter import evaluate_urls
from tests.llm.corpus import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.plans import physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "allow"),
    ("a.test", "/en/", "block"),
    ("b.a.test", "/en/", "allow"),
    ("test", "/en/x/", "allow"),
    ("b.invalid", "/é", "allow"),
    ("b.invalid", "/é", "block"),
    ("c.b.invalid", "", "allow"),
]
BLOCKED_DOMAINS = ["b.test", "a.invalid", "c.a.invalid"]


def reference_verdict(url):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    blocked_domain = max(
        (d for d in BLOCKED_DOMAINS if f".{host}".endswith(f".{d}")),
        key=len,
        default=None,
    )
    *_, verdict, rule = max(
        matching_rules, default=("block" if blocked_domain else "allow", None)
    )
    return host, path, rule, verdict, blocked_domain


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    members_df = spark.range(0, 90_000, 30).select(
        col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.build(members_df.union(members_df), universe_df)
    assert len(cascade.levels) >= 3
    assert sum(level.shape.words for level in cascade.levels) * 8 < 3 * 3000
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 30 == 0)
    ).isEmpty()
    assert members_df.filter(~cascade.contains(col("key"))).isEmpty()
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


@pytest.mark.parametrize(
    "cascade_entries", [100, 5], ids=["one cascade", "two cascades"]
)
def test_verdicts_match_brute_force_reference(spark, cascade_entries):
    rng = random.Random(6)
    schemes = ["http://", "x://", "://", "", "http:/"]
    labels = [
        "a.",
        "b.",
        "B.",
        "c.",
        "xa.",
        ".",
        "É.",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x/y",
        "/é1",
        "?to=://a.test/en/",
        "#/en/",
        ":80/en/",
        "/en/\n",
    ]
    urls = [
        "".join([rng.choice(schemes), *rng.choices(labels, k=rng.randrange(4))])
        + rng.choice(["test", "TEST", "invalid", "contest"])
        + rng.choice(suffixes)
        for _ in range(3000)
    ]
    urls += [None, "", f"http://{'x.' * 50_000}a.test/en/{'y' * 100_000}"]
    edge_case_rules = [
        RULES[0],
        (None, "/", "block"),
        ("", "", "block"),
        ("test", "/e", None),
    ]
    rules_df = create_df(
        spark,
        [*RULES[:-1], ("C.b.invalid", None, "allow"), *edge_case_rules],
        RULES_SCHEMA,
    )
    pages_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in urls], "url string"),
        "Host",
        "key",
        "verdict",
    )
    blocklist_df = create_df(
        spark, [(domain,) for domain in [*BLOCKED_DOMAINS, None]], "domain string"
    )
    verdicts_df = evaluate_urls(pages_df, rules_df, blocklist_df, cascade_entries)
    actual = verdicts_df.select(
        "url", "key", "host", "path", "rule", "verdict", "blocked_domain"
    ).collect()
    assert Counter(actual) == Counter(
        (url, "own", *reference_verdict(url)) for url in urls
    )
    assert len({row.rule for row in actual}) == 7
    # Only matches from additional cascades need a join, and the pages are never materialized.
    plan = physical_plan(verdicts_df)
    is_single_cascade = cascade_entries > len(RULES) + len(BLOCKED_DOMAINS)
    assert (
        not re.search("Join|Exchange", plan)
        if is_single_cascade
        else plan.count("Join") == 1
    )
    assert not re.search(r"FileScan parquet \[url", plan)
    assert_no_python_udfs(verdicts_df)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = create_df(spark, [("http://a.test/en/",)], "url string")
    assert evaluate_urls(pages_df, create_df(spark, [], RULES_SCHEMA)).select(
        "rule", "verdict"
    ).first() == (None, "allow")
    assert (
        evaluate_urls(
            create_df(spark, [], "url string"), create_df(spark, RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(PySparkException, match="must allow or block"):
        evaluate_urls(pages_df, create_df(spark, [("test", "/", "deny")], RULES_SCHEMA))
