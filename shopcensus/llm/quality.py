"""Document quality rules based on word counts and compression ratio.

Prose has a fairly stable compression ratio. Text that compresses much better is repetitive, and
text that compresses much worse is noise or encoded data. A compressor starts with no history, so
the ratio and its thresholds depend on length. Fixed-size chunks are checked as well as the whole
text, to catch documents whose repetitive and random parts cancel out. Runs in one scan, no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shopcensus.llm.batches import map_texts

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_ZSTANDARD_LEVEL = 3
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""

# (size in bytes, min ratio, max ratio) for Latin-script prose, where ratio is compressed size over
# original size. Thresholds between rows are interpolated on the logarithm of the size.
PROSE_BANDS = (
    (32, 0.70, 1.40),
    (64, 0.58, 1.20),
    (128, 0.46, 1.00),
    (256, 0.40, 0.83),
    (512, 0.36, 0.74),
    (1024, 0.33, 0.68),
    (4096, 0.29, 0.62),
    (65536, 0.22, 0.56),
    (1048576, 0.18, 0.54),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios for texts of the given sizes.

        Below the first band the zstd frame header dominates, so there is no upper limit.
        """
        band_sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        log_band_sizes = np.log(band_sizes)
        return np.interp(log_sizes, log_band_sizes, min_ratios), np.interp(
            log_sizes, log_band_sizes, max_ratios, left=np.inf
        )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _word_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield chunks of exactly `size` bytes covering the text; the last two may overlap."""
    if len(text) >= size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[list]:
        compress = zstandard.ZstdCompressor(level=_ZSTANDARD_LEVEL).compress
        min_ratio, max_ratio = map(float, rules.limits(rules.chunk_bytes))

        def compression_ratio(text: bytes) -> float | None:
            return len(compress(text)) / len(text) if text else None

        def count_chunks(text: bytes) -> tuple[int, ...]:
            ratios = [
                compression_ratio(chunk) for chunk in _chunks(text, rules.chunk_bytes)
            ]
            return (
                len(ratios),
                sum(r < min_ratio for r in ratios),
                sum(r > max_ratio for r in ratios),
            )

        for batch in batches:
            texts = batch.to_pylist()
            yield [
                *zip(*map(_word_counts, texts)),
                list(map(compression_ratio, texts)),
                *rules.limits(np.array(list(map(len, texts)))),
                *zip(*map(count_chunks, texts)),
            ]

    return map_texts(docs, compute_metrics, _METRICS_SCHEMA)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add metrics for each full `text`, plus `base_failed`, `reason` and `kept`.

    Words are separated by ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in repeated 5-grams. Too few words or too many repeated words set
    `base_failed`. `reason` names the first failed rule and is null exactly when `kept` is true.

    A null or empty text has zero counts and a null `ratio`, and fails for too few words. A text
    shorter than one chunk is evaluated only as a whole. Ratio thresholds are inclusive. Duplicate
    rows get identical results, and empty input returns no rows. Other columns pass through unless
    an added column of the same name overwrites them.
    """
    too_few_words = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_repetitive = col("n_repetitive_chunks")
    n_incompressible = col("n_incompressible_chunks")
    too_many_outliers = (
        n_repetitive + n_incompressible > rules.max_odd_chunk_share * col("n_chunks")
    )
    reason = (
        when(too_few_words, "few_words")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("min_ratio"), "repetitive")
        .when(col("ratio") > col("max_ratio"), "incompressible")
        .when(
            too_many_outliers & (n_repetitive >= n_incompressible), "repetitive_chunks"
        )
        .when(too_many_outliers, "incompressible_chunks")
    )
    result_cols = {
        "base_failed": too_few_words | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return _with_quality_metrics(docs, rules).withColumns(result_cols)
