"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shopcensus.llm import queries
from shopcensus.llm.characters import hash_words
from shopcensus.llm.decontamination import LeakRules, flag_leaks
from shopcensus.llm.wand import BlockMaxIndex
from tests.llm.corpus import collect_by_id, create_df, prose, with_conflicting_columns
from tests.plans import physical_plan

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = rng.random((40, 200)) ** 3 * (rng.random((40, 200)) < rng.random((40, 1)))
    weights[:, 77] += 0.01
    query_terms = rng.random((150, 40)) < rng.random((150, 1)) / 2
    terms, items = np.nonzero(weights)
    index = BlockMaxIndex(terms, items, weights[terms, items], block_size)
    hits = sorted(index.search(*np.nonzero(query_terms), threshold))
    scores = query_terms @ weights
    assert (
        [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold))) != []
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_word_hashes_ignore_position_case_and_unicode_form():
    first_hashes, offsets = hash_words(["Café, ab新品".encode(), b"", b"ba"])
    second_hashes, _ = hash_words(["... ba AB  cafe\u0301 品".encode()])
    assert offsets.tolist() == [0, 4, 4, 5]
    assert len(set(first_hashes)) == 5
    assert second_hashes.tolist() == first_hashes[[4, 1, 0, 3]].tolist()


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 2500], ids=["one index", "several indexes"]
)
def test_flags_injected_leaks_and_ignores_incidental_overlaps(spark, shard_bytes):
    questions = {n: prose(n, 30, "bb") for n in range(8)} | {8: prose(8, 400, "bb")}
    answers = {n: prose(n, 12, "cc") for n in questions}
    items = [(n, questions[n], answers[n]) for n in questions]
    items += [
        items[1],
        (11, *items[1][1:]),
        (20, None, None),
        (21, "ka", "ki"),
        (None, prose("x", 7, "cc"), ""),
    ]
    expected = {
        f"{prose(1)} {questions[0].upper().replace(' ', ', ')}\nAnswer: {answers[0]}": [
            0
        ],
        questions[1]: [1, 11],
        f"{answers[2]} {prose(2, 500)} {questions[3]}": [2, 3],
        f"{prose(3, 200_000)} {questions[4]}": [4],
        " ".join(w if n % 9 else "other" for n, w in enumerate(questions[5].split())): [
            5
        ],
        " ".join(questions[6].split()[:9]): [],
        " ".join(reversed(questions[7].split())): [],
        f"{prose('x', 7, 'cc')} ka ki": [None],
        **{
            f"{prose(4, i)} {' '.join(questions[8].split()[i : i + 13])}": [8]
            for i in range(80, 135)
        },
        None: [],
        "": [],
    }
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in [*expected, questions[1]]]),
        "leaks",
        "score",
    )
    results = flag_leaks(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    assert len(results) == len(expected) + 1
    for row in results:
        assert [leak.item_id for leak in row.leaks] == expected[row.text]
        assert (row.contaminated, row.score) == (bool(row.leaks), "own")
    overlaps = {leak.item_id: tuple(leak[2:]) for row in results for leak in row.leaks}
    assert [overlaps[n] for n in (0, 1, 2, None)] == [
        (1, 1, 30),
        (1, 0, 30),
        (0, 1, 12),
        (1, None, 7),
    ]


def test_scores_with_bm25_and_treats_last_sentence_as_answer(spark):
    texts = [f"{prose(n, 12 + 5 * n)} a b a b? {prose(-n, 6, 'cc')}." for n in range(5)]
    bigram_counts = [Counter(pairwise(re.findall(r"\w+", text))) for text in texts]
    avg_length = sum(counts.total() for counts in bigram_counts) / 5
    question, score = texts[2].partition("?")[0], 0
    for bigram in set(pairwise(question.split())):
        doc_freq = sum(bigram in counts for counts in bigram_counts)
        tf = bigram_counts[2][bigram]
        saturation = tf + 1.2 * (0.25 + 0.75 * bigram_counts[2].total() / avg_length)
        score += (
            math.log(1 + (5.5 - doc_freq) / (doc_freq + 0.5)) * tf * 2.2 / saturation
        )
    flagged_df = flag_leaks(
        create_df(spark, [(1, question)]),
        create_df(spark, list(enumerate(texts)), "item_id long, text string"),
    )
    assert flagged_df.first().leaks == [(2, pytest.approx(score), 1, 0, 26)]
    assert "Exchange" not in physical_plan(flagged_df)


def test_scores_are_independent_of_index_sharding(spark):
    rows = [(n, prose(n, 15 + 4 * n), prose(-n, 6)) for n in range(12)]
    docs_df = create_df(spark, [row[:2] for row in rows])
    items_df = create_df(spark, rows, ITEMS_SCHEMA)

    def collect_scores(**options):
        results = flag_leaks(docs_df, items_df, **options).collect()
        return {
            (row.doc_id, leak.item_id): leak.score
            for row in results
            for leak in row.leaks
        }

    unsharded_scores = collect_scores()
    assert set(unsharded_scores) == {(n, n) for n in range(12)}
    assert collect_scores(shard_bytes=1500) == pytest.approx(
        unsharded_scores, rel=1e-12
    )


def test_flags_full_match_of_short_question_or_item_only_if_distinctive(spark):
    items = [
        "Who wrote Hamlet? Shakespeare",
        "What is the capital city of Australia? Canberra",
        "Which planet is known as the red planet? Mars is known by that name.",
        "Who wrote Emma? Austen",
        *(
            f"What is it? {answer}"
            for answer in ("A small red fox", "An old oak", "North wind")
        ),
        "Why? Because",
    ]
    expected = {
        "Who wrote Hamlet? Shakespeare": [0],
        "What is the capital city of Australia?": [1],
        "Which planet is known as the red planet? Mars": [2],
        "Who wrote this? What is the capital city of Peru?": [],
        "What is it? Why? Because the red planet is known": [],
    }
    docs_df = create_df(
        spark,
        [(n, f"{prose(n)} {text} {prose(-n)}") for n, text in enumerate(expected)],
    )
    benchmark_df = create_df(spark, list(enumerate(items)), "item_id long, text string")
    results = collect_by_id(flag_leaks(docs_df, benchmark_df))
    assert [[leak.item_id for leak in results[n].leaks] for n in range(5)] == list(
        expected.values()
    )


def find_leaks_brute_force(docs, items, rules):
    """Yield ((doc_id, item_id), score) for each leak by scoring all passages against all items."""

    def ngrams(words, width):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def idf(doc_freq):
        return math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))

    bigram_counts = [Counter(pairwise(question + answer)) for question, answer in items]
    avg_length = sum(map(Counter.total, bigram_counts)) / len(bigram_counts)
    doc_freqs = Counter(b for c in bigram_counts for b in c)
    for item_id, (counts, (question, answer)) in enumerate(zip(bigram_counts, items)):
        item_words, length_norm = question + answer, 1.2 * (
            0.25 + 0.75 * counts.total() / avg_length
        )
        weights = {
            bigram: idf(doc_freqs[bigram]) * tf * 2.2 / (tf + length_norm)
            for bigram, tf in counts.items()
        }
        distinctive_spans = [
            words
            for words in (question, item_words)
            if sum(idf(doc_freqs[b]) / counts[b] for b in pairwise(words))
            >= 2 * idf(1) - 1e-9
        ][:1]
        retrieval_spans = (
            ngrams(item_words, min(rules.retrieval_words, len(item_words)))
            + distinctive_spans
        )
        threshold = min(
            sum(weights[bigram] / counts[bigram] for bigram in pairwise(span))
            for span in retrieval_spans
        )
        for doc_id, words in enumerate(docs):
            starts = range(0, len(words), rules.passage_words - rules.passage_overlap)
            passages = (
                set(pairwise(words[i : i + rules.passage_words])) for i in starts
            )
            score = max(
                sum(weights.get(bigram, 0) for bigram in passage)
                for passage in passages
            )
            if score < threshold * (1 - 1e-9):
                continue
            num_shared = 0
            for part in (question, answer):
                width = min(rules.shingle_words, len(part))
                match_starts = [
                    i
                    for i, shingle in enumerate(ngrams(part, width))
                    if shingle in ngrams(words, width)
                ]
                num_covered = len(
                    {i + offset for i in match_starts for offset in range(width)}
                )
                num_shared += num_covered * (
                    num_covered >= rules.min_overlap * len(part)
                )
            exact_match_spans = map(
                tuple, ngrams(item_words, rules.long_run) + distinctive_spans
            )
            min_shared = min(max(len(item_words), rules.shingle_words), rules.min_words)
            if num_shared >= min_shared or any(
                span in ngrams(words, len(span)) for span in exact_match_spans
            ):
                yield (doc_id, item_id), score


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 1500], ids=["one index", "several indexes"]
)
def test_passages_thresholds_and_overlaps_match_brute_force(spark, shard_bytes):
    rng = random.Random(9)
    rules = LeakRules(passage_words=24, passage_overlap=10)

    def random_words(min_count, max_count):
        return [
            f"w{rng.randrange(14)}" for _ in range(rng.randint(min_count, max_count))
        ]

    def make_noisy_excerpt(question, answer):
        excerpt = rng.choice(
            [question, answer, question + answer, (question + answer)[2:]]
        )
        return [word for word in excerpt if rng.random() < 0.95]

    items = [(random_words(2, 24), random_words(1, 9)) for _ in range(50)]
    docs = [
        random_words(0, 40)
        + make_noisy_excerpt(*rng.choice(items))
        + random_words(1, 20)
        for _ in range(300)
    ]
    results = flag_leaks(
        create_df(spark, list(enumerate(map(" ".join, docs)))),
        create_df(
            spark,
            [(n, *map(" ".join, parts)) for n, parts in enumerate(items)],
            ITEMS_SCHEMA,
        ),
        rules,
        shard_bytes,
    ).collect()
    scores = {
        (row.doc_id, leak.item_id): leak.score for row in results for leak in row.leaks
    }
    assert scores == pytest.approx(dict(find_leaks_brute_force(docs, items, rules)))
    assert 100 < len(scores) < 250


def test_empty_inputs_flag_no_leaks(spark):
    docs_df = create_df(spark, [(1, prose(1))])
    items_df = create_df(spark, [(1, prose(1), None)], ITEMS_SCHEMA)
    for empty_items in ([], [(1, None, "")]):
        assert (
            not flag_leaks(docs_df, create_df(spark, empty_items, ITEMS_SCHEMA))
            .first()
            .contaminated
        )
    assert flag_leaks(create_df(spark, []), items_df).collect() == []


def test_leaks_in_realistic_corpus_match_substring_search(spark, small):
    items = queries.read_table(spark, small, "benchmark").collect()
    results = collect_by_id(queries.benchmark_leaks(spark, small))
    for doc in queries.read_table(spark, small, "documents").collect():
        expected_ids = [item.item_id for item in items if item.text in doc.text]
        assert [leak.item_id for leak in results[doc.doc_id].leaks] == expected_ids
    assert sum(row.contaminated for row in results.values()) > 10
