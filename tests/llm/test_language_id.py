"""Test Kneser-Ney against its textbook definition, and language identification on held-out text."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shopcensus.llm import kneser_ney, queries
from shopcensus.llm.characters import character_grams
from shopcensus.llm.language_id import train_identifier
from tests.llm.corpus import collect_by_id, create_df, prose, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
TRAINED_LANGUAGES = ("aa", "bb", "cc")


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = reference_ngram_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discount = kneser_ney._discount_from_counts(np.array(list(counts.values())))
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def codes(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_reference_and_sum_to_one():
    train_text = prose(1, 200)
    test_text = prose(2, 20) + prose(3, 10, "bb")
    counts = Counter(train_text[i : i + 3] for i in range(len(train_text) - 2))
    model = kneser_ney.estimate(codes(counts), np.array(list(counts.values())))
    test_ngrams = [test_text[i : i + 3] for i in range(len(test_text) - 2)]
    expected = [reference_ngram_probability(counts, ngram) for ngram in test_ngrams]
    assert 2 ** -kneser_ney.surprisal(model, codes(test_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    assert all((level.grams[1:] > level.grams[:-1]).all() for level in model)

    continuations = np.tile(codes(["ka "]), (kneser_ney.ALPHABET_SIZE, 1))
    continuations[:, -1] = np.arange(kneser_ney.ALPHABET_SIZE)
    assert np.sum(2 ** -kneser_ney.surprisal(model, continuations)) == pytest.approx(
        1, rel=1e-5
    )


def test_ngrams_ignore_non_letters_and_respect_text_boundaries():
    ngrams, sequence, starts = character_grams(["Ab, 1 É".encode(), b"", b"c\xff"], 2)
    decoded = ["".join(map(chr, ngram)) for ngram in ngrams[sequence]]
    ngrams_per_text = [
        [ngram for ngram in part if "\0" not in ngram]
        for part in np.split(np.array(decoded, object), starts[1:])
    ]
    assert ngrams_per_text == [[" a", "ab", "b ", " é", "é "], [], [" c", "c "]]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(n, 5 + n % 90, lang), lang)
        for lang in TRAINED_LANGUAGES
        for n in range(600)
    ]
    rows += [(None, "aa"), ("123", "zz"), (prose(0, 50, "dd"), None), *rows[:5]]
    return train_identifier(
        with_conflicting_columns(
            create_df(spark, rows, LABELLED_SCHEMA), "held", "gram"
        )
    )


def test_accepts_trained_languages_and_rejects_others(spark, identifier):
    known_lang_docs = [
        (f"{lang} {n}", prose(-n, 4 * n, lang))
        for lang in TRAINED_LANGUAGES
        for n in range(1, 25)
    ]
    edge_cases = {
        "null": None,
        "empty": "",
        "no letter": "12 + 3 = 🔥",
        "other script": prose(5, 50, "dd"),
        "other language": "Whiffy jumbo vex glyphs flub dwarf jinx " * 5,
        "very long": prose(6, 2000, "bb").upper() * 200,
        None: prose(7, 30, "cc"),
    }
    docs_df = with_conflicting_columns(
        create_df(
            spark, [*known_lang_docs, *edge_cases.items()], "doc_id string, text string"
        ),
        "SCORE",
        "lang",
    )
    results = collect_by_id(identifier.identify(docs_df))
    assert list(identifier.models) == list(TRAINED_LANGUAGES)
    for doc_id, _ in known_lang_docs:
        assert (
            results[doc_id].lang_pred,
            results[doc_id].accepted,
            results[doc_id].lang,
        ) == (doc_id[:2], True, "own")
        assert 0.9 < results[doc_id].score <= 1
    for doc_id in ("null", "empty", "no letter"):
        row = results[doc_id]
        assert (row.lang_pred, row.score, row.accepted, row.entropy) == (
            "und",
            0,
            False,
            None,
        )
    for doc_id in ("other script", "other language"):
        assert (
            results[doc_id].lang_pred in TRAINED_LANGUAGES
            and not results[doc_id].accepted
        )
    assert (results["very long"].lang_pred, results[None].lang_pred) == ("bb", "cc")
    assert results["very long"].scored_chars == len(edge_cases["very long"]) + 1


def test_identical_models_break_ties_alphabetically_and_retain_all_ngrams(spark):
    rows = [(prose(n), lang) for lang in ("yy", "xx") for n in range(3)]
    tied_identifier = train_identifier(
        create_df(spark, rows, LABELLED_SCHEMA), order=2, max_grams=2
    )
    total_sizes = Counter()
    bigrams = {bigram for text, _ in rows for bigram in pairwise(f" {text} ")}
    for shard in tied_identifier.models.shards:
        top_levels = {
            lang: model[-1]
            for lang, model in tied_identifier.models.load(shard).items()
        }
        shard_sizes = Counter(
            {lang: len(level.grams) for lang, level in top_levels.items()}
        )
        assert shard_sizes.total() <= 2 or [
            len(level.contexts) for level in top_levels.values()
        ] == [1]
        total_sizes += shard_sizes
    assert total_sizes == {"xx": len(bigrams), "yy": len(bigrams)}
    result_df = tied_identifier.identify(create_df(spark, [(1, prose(9))] * 2)).select(
        "lang_pred", "score"
    )
    assert result_df.collect() == [("xx", 0.5)] * 2


def test_results_are_independent_of_model_sharding(spark):
    rows = [(prose(n, 20, lang), lang) for lang in ("aa", "dd") for n in range(40)]
    labelled_df = create_df(spark, rows, LABELLED_SCHEMA)
    texts = [prose(-1, 30, lang) for lang in ("aa", "aa", "bb", "dd")] + [
        None,
        "",
        "12",
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, list(enumerate(texts))), "Entropy"
    )
    unsharded = train_identifier(labelled_df)
    sharded = train_identifier(labelled_df, max_grams=700)
    assert collect_by_id(sharded.identify(docs_df)) == collect_by_id(
        unsharded.identify(docs_df)
    )
    assert sharded.entropy_limits == unsharded.entropy_limits != {}
    assert len(sharded.models.shards) > 2

    def extract_ngrams(text):
        padded = f"\0\0 {text} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts = Counter(
        ngram for text, lang in rows if lang == "aa" for ngram in extract_ngrams(text)
    )
    expected = -np.mean(
        np.log2(
            [
                reference_ngram_probability(counts, ngram)
                for ngram in extract_ngrams(texts[0])
            ]
        )
    )
    assert collect_by_id(unsharded.identify(docs_df))[0].entropy == pytest.approx(
        expected, rel=1e-5
    )


def test_handles_empty_training_data_and_empty_input(spark, identifier):
    untrained = train_identifier(create_df(spark, [], LABELLED_SCHEMA))
    result_df = untrained.identify(create_df(spark, [(1, "word")])).select(
        "lang_pred", "score", "accepted"
    )
    assert result_df.collect() == [("und", 0, False)]
    assert identifier.identify(create_df(spark, [])).collect() == []


def test_identifies_held_out_documents_in_realistic_corpus(spark, small):
    result_df = queries.document_languages(spark, small).join(
        queries.read_table(spark, small, "documents"), "doc_id"
    )
    held_out = result_df.filter("held_out").toPandas()
    assert len(held_out) > 200
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.accepted.mean() > 0.98
