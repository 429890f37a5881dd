"""Detect benchmark contamination in training documents using BM25 retrieval and overlap checks.

Benchmark items are stored in a BM25 index of word bigrams, which is serialized with the tasks. Each
document is split into overlapping passages, each passage is used as a query, and block-max WAND
retrieves all items above the threshold. A retrieved item counts as leaked only if the document also
overlaps its question or answer. Matching ignores case and punctuation. The documents are scanned
once and are not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from shopcensus.llm.batches import find_sorted, map_texts, expand_ranges, utf8_bytes
from shopcensus.llm.characters import hash_rows, sliding_windows, hash_words
from shopcensus.llm.frames import temp_column_name
from shopcensus.llm.wand import BlockMaxIndex
from shopcensus.operators.joins import lookup_join, union_all
from shopcensus.sources.scratch import materialize

_WORDS_PER_TERM = 2
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_POSTINGS_PER_BLOCK = 16
_ROUNDING_TOLERANCE = 1e-9
_LEAKS_SCHEMA = """array<struct<item_id: long, score: double, question_overlap: double,
    answer_overlap: double, longest_run: long>>"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    An item's retrieval threshold is the BM25 score of its lowest-scoring window of `retrieval_words`
    words, so a passage containing any such window retrieves it. The overlap of a part (question or
    answer) is the fraction of its words covered by shingles found in the document. An item has
    leaked if the parts that reach `min_overlap` have at least `min_words` matched words in total
    (all words, for shorter items), or if `long_run` of its words appear consecutively.

    A full match of the question or the entire item is a leak at any length, unless it could be
    coincidental. A match is treated as coincidental if the IDFs of its bigrams sum to less than
    `min_rarity`, with IDF normalized to 1 for a bigram that occurs in a single item.
    """

    passage_words: int = 128
    passage_overlap: int = 32
    retrieval_words: int = 8
    shingle_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10
    long_run: int = 13
    min_rarity: float = 2.0

    def __post_init__(self) -> None:
        widths = [
            _WORDS_PER_TERM,
            self.retrieval_words,
            self.passage_overlap,
            self.passage_words / 2,
        ]
        if widths != sorted(widths):
            raise ValueError(
                "need 2 <= retrieval_words <= passage_overlap <= passage_words / 2"
            )


def _extract_terms(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position within the text, and hash of every term."""
    text_ids, positions = expand_ranges(
        offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - _WORDS_PER_TERM + 1)
    )
    return (
        text_ids,
        positions - offsets[text_ids],
        hash_rows(sliding_windows(words, _WORDS_PER_TERM))[positions],
    )


def _match_shingles(
    item_words: np.ndarray, doc_words: np.ndarray, width: int
) -> np.ndarray:
    return np.isin(
        hash_rows(sliding_windows(item_words, width)),
        hash_rows(sliding_windows(doc_words, width)),
    )


def _build_bm25_postings(items_df: DataFrame) -> DataFrame:
    """Compute the BM25 `weight` and normalized IDF (`rarity`) per `shard`, `item` and `term`.

    Term statistics are computed over all items, not per shard.
    """

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            text_ids, _, hashes = _extract_terms(*hash_words(texts.to_pylist()))
            yield [
                np.split(
                    hashes.view(np.int64),
                    np.searchsorted(text_ids, range(1, len(texts))),
                )
            ]

    full_text = concat("question", utf8_bytes(lit(" ")), "answer").cast("string")
    tokenized_df = map_texts(items_df, tokenize_batches, "terms array<long>", full_text)
    tokenized_df = tokenized_df.select(
        "shard", "item", "terms", size("terms").alias("length")
    )
    tokenized_df = materialize(tokenized_df, "item-terms")
    num_items, total_terms = tokenized_df.agg(count("*"), F.sum("length")).first()
    terms_df = tokenized_df.withColumn("term", explode("terms"))
    postings_df = terms_df.groupBy("shard", "item", "length", "term").agg(
        count("*").alias("times")
    )
    doc_freqs_df = postings_df.groupBy("term").agg(count("*").alias("holders"))

    doc_freq = col("holders")
    term_freq = col("times")
    idf = log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1
        - _LENGTH_WEIGHT
        + _LENGTH_WEIGHT * col("length") / max(total_terms / num_items, 1)
    )
    weight = (
        idf * term_freq * (_SATURATION + 1) / (term_freq + _SATURATION * length_norm)
    )
    joined_df = lookup_join(postings_df, doc_freqs_df, ["term"])
    normalized_idf = (idf / math.log1p((num_items - 0.5) / 1.5)).alias("rarity")
    return joined_df.select(
        "shard", "item", "term", weight.alias("weight"), normalized_idf
    )


class _ItemIndex:
    """Retrieval index and word hashes for a set of items, built from their weighted postings."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        items = items.sort_by("item")
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        self._words, self._part_borders = hash_words(
            [part for pair in qa_pairs for part in pair]
        )
        item_indices, _, hashes = _extract_terms(self._words, self._part_borders[::2])
        self._vocabulary, term_ids = np.unique(hashes, return_inverse=True)

        num_items = len(self._ids)
        posting_keys, posting_indices, term_freqs = np.unique(
            term_ids * num_items + item_indices, return_inverse=True, return_counts=True
        )
        terms, items = np.divmod(posting_keys, num_items)
        sort_order = np.lexsort(
            (postings["item"], postings["term"].to_numpy().view(np.uint64))
        )
        weights = postings["weight"].to_numpy()[sort_order]
        lengths = np.bincount(item_indices, minlength=num_items)

        def expand_to_term_positions(posting_values: np.ndarray) -> list[np.ndarray]:
            return np.split(
                (posting_values / term_freqs)[posting_indices], np.cumsum(lengths)[:-1]
            )

        idfs = expand_to_term_positions(postings["rarity"].to_numpy()[sort_order])
        question_lengths = np.diff(self._part_borders)[::2]
        self._telling_words = list(map(self._telling_opening, idfs, question_lengths))
        # Normalize weights by each item's threshold so that all items share a threshold of 1.
        thresholds = map(
            self._threshold, expand_to_term_positions(weights), self._telling_words
        )
        self._thresholds = np.array(list(thresholds))
        normalized_weights = weights / self._thresholds[items]
        self._index = BlockMaxIndex(
            terms, items, normalized_weights, _POSTINGS_PER_BLOCK
        )

    def _telling_opening(self, idfs: np.ndarray, question_length: int) -> int:
        """Return the word count of the question if it reaches `min_rarity`.

        Otherwise fall back to the entire item, and return 0 if neither qualifies.
        """
        for num_terms in (max(question_length - _WORDS_PER_TERM + 1, 0), len(idfs)):
            if (
                num_terms
                and idfs[:num_terms].sum()
                >= self._rules.min_rarity - _ROUNDING_TOLERANCE
            ):
                return num_terms + _WORDS_PER_TERM - 1
        return 0

    def _threshold(self, weights: np.ndarray, prefix_length: int) -> float:
        width = min(self._rules.retrieval_words - _WORDS_PER_TERM + 1, len(weights))
        min_score = sliding_windows(weights, width).sum(axis=1).min()
        if prefix_length:
            min_score = min(
                min_score, weights[: prefix_length - _WORDS_PER_TERM + 1].sum()
            )
        return min_score * (1 - _ROUNDING_TOLERANCE)

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best BM25 score for each (document, item) pair with a passage above the threshold."""
        stride = self._rules.passage_words - self._rules.passage_overlap
        doc_ids, positions, hashes = _extract_terms(words, offsets)
        term_ids = find_sorted(self._vocabulary, hashes)
        doc_ids, positions, term_ids = (
            values[term_ids >= 0] for values in (doc_ids, positions, term_ids)
        )
        passage_offsets = np.append(0, np.cumsum(np.diff(offsets) // stride + 1))
        passage_term_keys = (passage_offsets[doc_ids] + positions // stride) * len(
            self._vocabulary
        ) + term_ids
        in_overlap = (positions >= stride) & (
            positions % stride <= self._rules.passage_overlap - _WORDS_PER_TERM
        )
        passage_term_keys = np.union1d(
            passage_term_keys, passage_term_keys[in_overlap] - len(self._vocabulary)
        )

        best_scores = defaultdict(float)
        queries = np.divmod(passage_term_keys, len(self._vocabulary))
        for passage_id, item_index, score in self._index.search(
            *queries, threshold=1.0
        ):
            doc_item_key = (
                int(np.searchsorted(passage_offsets, passage_id, "right")) - 1,
                item_index,
            )
            best_scores[doc_item_key] = max(
                best_scores[doc_item_key], score * self._thresholds[item_index]
            )
        return best_scores

    def _verify(self, item_index: int, doc_words: np.ndarray) -> dict | None:
        """Return the overlap metrics if the item has leaked into the document, otherwise None."""
        rules = self._rules
        start, answer_start, end = self._part_borders[
            2 * item_index : 2 * item_index + 3
        ]
        overlaps, matched_words = [], 0
        for part in (self._words[start:answer_start], self._words[answer_start:end]):
            if not (width := min(rules.shingle_words, len(part))):
                overlaps.append(None)
                continue
            match_mask = _match_shingles(part, doc_words, width)
            covered_words = np.count_nonzero(np.convolve(match_mask, np.ones(width)))
            overlaps.append(covered_words / len(part))
            matched_words += covered_words * (overlaps[-1] >= rules.min_overlap)

        match_mask = _match_shingles(
            self._words[start:end], doc_words, rules.shingle_words
        )
        max_consecutive_shingles = (
            np.diff(np.flatnonzero(~np.pad(match_mask, 1))).max() - 1
        )
        longest_run = int(
            max_consecutive_shingles
            and max_consecutive_shingles + rules.shingle_words - 1
        )
        required_words = np.clip(end - start, rules.shingle_words, rules.min_words)
        prefix = self._words[start : start + self._telling_words[item_index]]
        # Longer prefixes are already handled by the matched word count.
        is_full_match = (
            0 < len(prefix) < required_words
            and _match_shingles(prefix, doc_words, len(prefix))[0]
        )
        if (
            matched_words < required_words
            and longest_run < rules.long_run
            and not is_full_match
        ):
            return None
        return {
            "question_overlap": overlaps[0],
            "answer_overlap": overlaps[1],
            "longest_run": longest_run,
        }

    def leaks(self, batches: Iterator[pa.Array]) -> Iterator[list]:
        """For each batch, yield the list of leaks found in each text."""
        for texts in batches:
            words, offsets = hash_words(texts.to_pylist())
            leaks_by_doc = [[] for _ in range(len(texts))]
            for (doc_id, item_index), score in self._retrieve(words, offsets).items():
                if metrics := self._verify(
                    item_index, words[offsets[doc_id] : offsets[doc_id + 1]]
                ):
                    leaks_by_doc[doc_id].append(
                        {"item_id": self._ids[item_index], "score": score, **metrics}
                    )
            yield [leaks_by_doc]


def _normalize_benchmark_items(items_df: DataFrame) -> DataFrame:
    if {"question", "answer"} <= set(items_df.columns):
        question = col("question")
        answer = col("answer")
    else:
        question = regexp_extract("text", r"(?s)^(.*[.!?]\s+(?=\S)|.*)", 1)
        answer = substr("text", length(question) + 1)
    qa_cols = utf8_bytes(question).alias("question"), utf8_bytes(answer).alias("answer")
    return items_df.select(col("item_id").cast("long"), *qa_cols).distinct()


def _build_shard_indexes(
    items_df: DataFrame, rules: LeakRules, shard_bytes: int
) -> Iterator[_ItemIndex]:
    items_df = materialize(
        items_df.withColumn("item", monotonically_increasing_id()), "items"
    )
    item_bytes = octet_length("question") + octet_length("answer") + 8
    if not (
        num_shards := -(
            -(items_df.agg(F.sum(item_bytes)).first()[0] or 0) // shard_bytes
        )
    ):
        return
    content_hash = xxhash64("item_id", "question", "answer")
    items_df = items_df.withColumn("shard", pmod(content_hash, lit(num_shards)))
    postings_df = materialize(_build_bm25_postings(items_df), "postings")
    for shard in range(num_shards):
        in_shard = col("shard") == shard
        if shard_postings := postings_df.filter(in_shard).drop("shard").toArrow():
            yield _ItemIndex(items_df.filter(in_shard).toArrow(), shard_postings, rules)


def _text_digest() -> Column:
    return sha2(utf8_bytes(), 256)


def _find_leaks(docs_df: DataFrame, index: _ItemIndex) -> DataFrame:
    """Return one row per `leak` found by the index, with the `digest` of the text containing it."""
    results_df = map_texts(
        docs_df.select("text"), index.leaks, f"leaks {_LEAKS_SCHEMA}"
    )
    return results_df.select(
        _text_digest().alias("digest"), explode("leaks").alias("leak")
    )


def flag_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add `leaks` (the benchmark items found anywhere in `text`, sorted by ID) and a `contaminated` flag.

    Items need an `item_id` and either `question` and `answer` columns or a single `text` column. If
    that text has multiple sentences, the last is treated as the answer. Each index holds about
    `shard_bytes` of items, so larger benchmarks are sharded. Each additional shard rescans the texts
    and materializes only its hits, which are joined back to the documents in a single join. Term
    statistics are computed over all items, so sharding affects neither scores nor leaks.

    Null or empty texts have no leaks. A null or empty question or answer has a null overlap, and
    single-word items never match. Duplicate items are counted once, but identical items with
    different IDs are all reported. Duplicate documents get the same result. If there are no items,
    nothing is flagged; if there are no documents, the result is empty. Existing `leaks` and
    `contaminated` columns are overwritten, and all other columns are preserved.
    """
    indexes = _build_shard_indexes(
        _normalize_benchmark_items(items_df), rules, shard_bytes
    )
    if first_index := next(indexes, None):
        flagged_df = map_texts(docs_df, first_index.leaks, f"leaks {_LEAKS_SCHEMA}")
    else:
        flagged_df = docs_df.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    leaks = col("leaks")
    temp_col = temp_column_name(docs_df)
    if extra_hit_dfs := [
        materialize(_find_leaks(docs_df, index), "hits") for index in indexes
    ]:
        hits_df = (
            union_all(extra_hit_dfs)
            .groupBy("digest")
            .agg(collect_set("leak").alias("leaks"))
        )
        hits_df = hits_df.select(struct("*").alias(temp_col))
        flagged_df = flagged_df.join(
            hits_df, _text_digest() == col(temp_col)["digest"], "left"
        )
        leaks = concat(leaks, coalesce(col(temp_col)["leaks"], array()))
    output_cols = {"leaks": sort_array(leaks), "contaminated": size(leaks) > 0}
    return flagged_df.withColumns(output_cols).drop(temp_col)
