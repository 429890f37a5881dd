"""Language identification using one character n-gram language model per language.

Spark counts the n-grams of all labelled documents. The models are shipped with the tasks, so
inference is a scan without a shuffle. Models too large for that are sharded, with one scan per shard.
Each text is assigned the language whose model gives the lowest per-character cross-entropy. The
prediction is rejected if that entropy exceeds the limit calibrated on held-out texts of the same
language and length, or if another language is about as likely.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sha2,
    sqrt,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shopcensus.functions.logic import let
from shopcensus.llm import kneser_ney
from shopcensus.llm.batches import limit_arrow_batch_size, map_texts, utf8_bytes
from shopcensus.llm.characters import PADDING, character_grams
from shopcensus.llm.frames import nested_literal, temp_column_name
from shopcensus.operators.joins import lookup_join, union_all
from shopcensus.sources.scratch import materialize, materialize_result, short_lived

UNDETERMINED = "und"
# Maps each language to the code point range covered for its n-grams' second-to-last character.
Shard = dict[str, range]

# Entropy varies more for short texts, so each length bucket has its own entropy limit.
_LENGTH_BUCKET_BOUNDS = (64, 512, 4096)
# One fold is held out for calibration.
_NUM_FOLDS = 10
# Costs are fixed-point integers, so their sums do not depend on how the models are sharded.
_STEPS_PER_BIT = 2**24
_SHARPNESS_GRID = [2.0**exponent for exponent in range(-5, 3)]
# Probability that a label is wrong. Without it, one mislabelled text would flatten every score.
_LABEL_NOISE = 0.01
# A limit estimated from n texts gets a margin of this many bits divided by sqrt(n).
_LIMIT_MARGIN_BITS = 4.0


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _length_bucket(length: Column) -> Column:
    return sum((length >= bound).cast("int") for bound in _LENGTH_BUCKET_BOUNDS)


def _fit_language_model(
    counts: pa.Table, lang: str, discounts: dict[int, float]
) -> list[kneser_ney.NgramLevel]:
    lang_counts = counts.filter(pc.field("lang") == lang)
    grams = np.frombuffer(b"".join(lang_counts["gram"].to_pylist()), np.uint32).reshape(
        len(lang_counts), -1
    )
    return kneser_ney.estimate(grams, lang_counts["count"].to_numpy(), discounts)


def _plan_shards(counts: DataFrame, max_grams: int) -> list[Shard]:
    """Range-partition each language's code points into shards of about `max_grams` n-grams."""
    shards, shard_size = [{}], 0
    for lang, code_point, num_grams in sorted(
        counts.groupBy("lang", "previous").count().collect()
    ):
        start = 0
        if shard_size and shard_size + num_grams > max_grams:
            if lang in shards[-1]:
                shards[-1][lang], start = (
                    range(shards[-1][lang].start, code_point),
                    code_point,
                )
            shards.append({})
            shard_size = 0
        shards[-1].setdefault(lang, range(start, kneser_ney.ALPHABET_SIZE))
        shard_size += num_grams
    return shards


class ShardedLanguageModels:
    """Language models built from one `column` of stored n-gram counts. Iteration yields the languages.

    All contexts of an n-gram end in the same character, which is used as the shard key. The only
    global statistics a shard needs are the discounts and unigrams, which Spark computes over all
    n-grams.
    """

    def __init__(self, counts: DataFrame, column: str, order: int, max_grams: int):
        self._counts = counts.withColumn("count", col(column)).filter("count > 0")
        self.order, self.shards = order, _plan_shards(self._counts, max_grams)
        levels = [self._counts.select("lang", "gram", "count")]
        for _ in range(order - 1):
            levels.append(
                levels[-1].groupBy("lang", expr("substr(gram, 5) AS gram")).count()
            )
        self._unigrams = levels[-1].toArrow()
        self._discounts = defaultdict(dict)
        by_length = union_all(levels).groupBy("lang", expr("length(gram) DIV 4"))
        count_of_counts = by_length.agg(
            *(count_if(col("count") == freq) for freq in (1, 2))
        )
        for lang, length, singletons, doubletons in count_of_counts.collect():
            self._discounts[lang][length] = kneser_ney.estimate_discount(
                singletons, doubletons
            )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._discounts))

    def load(self, shard: Shard) -> dict[str, list[kneser_ney.NgramLevel]]:
        """Load one model per language that scores the shard's n-grams the same as the full model."""
        bounds = {
            lang: [code_points.start, code_points.stop - 1]
            for lang, code_points in shard.items()
        }
        lang_bounds = try_element_at(
            nested_literal(bounds, "map<string, array<int>>"), col("lang")
        )
        counts = self._counts.filter(
            col("previous").between(lang_bounds[0], lang_bounds[1])
        )
        counts = counts.select("lang", "gram", "count").toArrow()
        models = {}
        for lang in shard:
            higher_orders = _fit_language_model(counts, lang, self._discounts[lang])[1:]
            models[lang] = (
                _fit_language_model(self._unigrams, lang, self._discounts[lang])
                + higher_orders
            )
        return models


def _with_shard_costs(
    docs: DataFrame, models: ShardedLanguageModels, shard: Shard
) -> DataFrame:
    """Add `entropy` (total cost of the shard's n-grams under each model) and `scored_chars`."""
    languages = list(models)
    order = models.order
    shard_models = models.load(shard)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            grams, gram_ids, offsets = character_grams(texts.to_pylist(), order)
            is_valid = (grams[:, -2:] != PADDING).all(axis=1)
            previous = grams[:, -2]
            totals = np.zeros((len(languages), len(offsets)), np.int64)
            for lang, model in shard_models.items():
                in_shard = (
                    is_valid
                    & (previous >= shard[lang].start)
                    & (previous < shard[lang].stop)
                )
                costs = np.zeros(len(grams), np.int64)
                costs[in_shard] = np.rint(
                    kneser_ney.surprisal(model, grams[in_shard]) * _STEPS_PER_BIT
                )
                totals[languages.index(lang)] = np.add.reduceat(
                    costs[gram_ids], offsets
                )
            yield [
                totals.T.tolist(),
                np.add.reduceat(is_valid[gram_ids], offsets, dtype=np.int64),
            ]

    schema = "entropy array<long>, scored_chars long"
    return map_texts(docs, score_batches, schema, when(_has_letter(), col("text")))


def _with_summed_costs(docs: DataFrame, models: ShardedLanguageModels) -> DataFrame:
    """Sum `_with_shard_costs` over all shards, keeping only one shard in memory at a time."""
    join_key = temp_column_name(docs)
    keyed = docs.withColumn(join_key, sha2(utf8_bytes(), 256))

    def sum_shard_costs() -> DataFrame:
        shard_dfs = (
            _with_shard_costs(keyed.select(join_key, "text"), models, shard)
            for shard in models.shards
        )
        costs = union_all(
            materialize(df.drop("text").distinct(), "costs") for df in shard_dfs
        )
        totals = array(
            *(F.sum(col("entropy")[index]) for index, _ in enumerate(models))
        )
        scored_chars = F.max("scored_chars").alias("scored_chars")
        return costs.groupBy(join_key).agg(totals.alias("entropy"), scored_chars)

    totals = materialize_result(docs.sparkSession, "summed-costs", sum_shard_costs)
    return lookup_join(keyed.drop("entropy", "scored_chars"), totals, [join_key]).drop(
        join_key
    )


def _with_entropies(docs: DataFrame, models: ShardedLanguageModels) -> DataFrame:
    """Add `entropy` (bits per character under each model) and `scored_chars`."""
    first_shard, *other_shards = models.shards
    costs = (
        _with_summed_costs(docs, models)
        if other_shards
        else _with_shard_costs(docs, models, first_shard)
    )
    scale = greatest("scored_chars", lit(1)) * _STEPS_PER_BIT
    return costs.withColumn("entropy", transform("entropy", lambda cost: cost / scale))


def _posterior(candidate_entropy: Column, sharpness: float) -> Column:
    """Return the posterior of the language with `candidate_entropy`, normalized over `entropy`.

    Characters are far from independent, so evidence is assumed to scale with sqrt(length).
    """
    scale = sharpness * sqrt("scored_chars")

    def inverse_posterior(entropy: Column) -> Column:
        return aggregate(
            "entropy", lit(0.0), lambda acc, x: acc + exp((entropy - x) * scale)
        )

    return 1 / let(candidate_entropy, inverse_posterior)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Per-language models with their calibrated score sharpness and rejection thresholds."""

    models: ShardedLanguageModels
    sharpness: float
    entropy_limits: dict[tuple[str, int], float]

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add `lang_pred`, `score`, `accepted`, `entropy` and `scored_chars`, based only on `text`.

        `score` is the probability of `lang_pred` among the trained languages; ties are broken
        alphabetically. Rejected texts still get their most likely language. A text that is null or
        has no letters is rejected with 'und', score 0 and null entropy, as is every text if no
        language was trained. Texts are scored in full, and duplicate rows are scored independently.
        Empty input gives empty output. Other columns are preserved unless an added column has the
        same name.
        """
        buckets = range(len(_LENGTH_BUCKET_BOUNDS) + 1)
        limits = [
            [self.entropy_limits.get((lang, bucket)) for bucket in buckets]
            for lang in self.models
        ]
        min_entropy = when(col("scored_chars") > 0, array_min("entropy"))
        best_index = (array_position("entropy", min_entropy) - 1).cast("int")
        limit = nested_literal(limits, "array<array<double>>")[best_index][
            _length_bucket(col("scored_chars"))
        ]
        score = when(
            min_entropy.isNotNull(), _posterior(min_entropy, self.sharpness)
        ).otherwise(0.0)
        language = nested_literal(list(self.models), "array<string>")[best_index]
        within_limit = min_entropy.isNotNull() & (
            limit.isNull() | (min_entropy <= limit)
        )
        return (
            _with_entropies(docs, self.models)
            .withColumn("lang_pred", coalesce(language, lit(UNDETERMINED)))
            .withColumn("score", score)
            .withColumn("accepted", within_limit & (col("score") >= min_score))
            .withColumn("entropy", min_entropy)
        )


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count each `gram` per `lang`, in all texts (`all_texts`) and the training split (`fitting_texts`).

    `previous` is the code point of the n-gram's second-to-last character.
    """
    key_cols = ["lang", "gram", "previous"]
    count_cols = ["all_texts", "fitting_texts"]
    schema = (
        "lang string, gram binary, previous int, all_texts long, fitting_texts long"
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (lang, is_held_out), texts in batch.to_pandas().groupby(
                ["lang", "held"]
            )["text"]:
                grams, gram_ids, _ = character_grams(texts.tolist(), order)
                is_valid = (grams[:, -2:] != PADDING).all(axis=1)
                counts = np.bincount(gram_ids)[is_valid]
                packed = pa.array(
                    grams[is_valid].view(f"V{4 * order}").ravel().tolist(), pa.binary()
                )
                columns = [
                    pa.repeat(lang, len(counts)),
                    packed,
                    grams[is_valid, -2].astype(np.int32),
                ]
                yield pa.record_batch(
                    [*columns, counts, counts * (not is_held_out)],
                    key_cols + count_cols,
                )

    limit_arrow_batch_size(labelled.sparkSession)
    return (
        labelled.select("lang", "held", utf8_bytes().alias("text"))
        .mapInArrow(count_batches, schema)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _tune_sharpness(scored: DataFrame) -> float:
    """Grid-search the sharpness that maximizes the log-likelihood of the held-out labels."""
    log_likelihoods = [
        F.sum(log(_posterior(col("own"), s) + _LABEL_NOISE)) for s in _SHARPNESS_GRID
    ]
    totals = scored.agg(
        *(F.round(log_likelihood, 6) for log_likelihood in log_likelihoods)
    ).first()
    return 1.0 if totals[0] is None else _SHARPNESS_GRID[int(np.argmax(totals))]


def _calibrate_entropy_limits(
    scored: DataFrame, false_rejection_rate: float
) -> dict[tuple[str, int], float]:
    """Return an upper quantile of held-out entropy, plus a margin, per language and length bucket."""
    bucket = _length_bucket(col("scored_chars")).alias("band")
    bits = (ceil(col("own") * 100) / 100).alias("bits")
    histogram = scored.groupBy("lang", bucket, bits).count()
    window = Window.partitionBy("lang", "band")
    limits = (
        histogram.withColumn("texts", F.sum("count").over(window))
        .withColumn("within", F.sum("count").over(window.orderBy("bits")))
        .filter(col("within") >= (1 - false_rejection_rate) * col("texts"))
        .groupBy("lang", "band")
        .agg(F.min(col("bits") + _LIMIT_MARGIN_BITS / sqrt("texts")))
    )
    return {(lang, bucket): limit for lang, bucket, limit in limits.collect()}


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` of every document that contains a letter and has a label.

    No n-grams are pruned. `max_grams` limits how many are in memory at a time, except that n-grams
    with the same language and second-to-last character are never split across shards. It affects
    only the number of scans, not the results. The counts remain in scratch storage, where the
    identifier reads them.

    `false_rejection_rate` is the fraction of in-distribution texts that may be rejected. It is
    calibrated on a 10% held-out split, with duplicates kept in the same split, using models trained
    on the rest; the final models are trained on all texts. If a language has no held-out text in a
    length bucket, no entropy limit applies to that bucket. Other columns are ignored, and empty
    input gives an identifier with no languages.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    is_held_out = pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(
        "text", col("lang").cast("string"), is_held_out.alias("held")
    )
    counts = materialize(_count_ngrams(labelled, order), "grams")
    with short_lived(docs.sparkSession):
        train_models = ShardedLanguageModels(counts, "fitting_texts", order, max_grams)
        lang_pos = array_position(
            nested_literal(list(train_models), "array<string>"), col("lang")
        ).cast("int")
        scored = _with_entropies(
            labelled.filter(col("held") & (lang_pos > 0)), train_models
        ).drop("text")
        scored = materialize(
            scored.withColumn("own", element_at("entropy", lang_pos)), "held-out"
        )
        return LanguageIdentifier(
            ShardedLanguageModels(counts, "all_texts", order, max_grams),
            _tune_sharpness(scored),
            _calibrate_entropy_limits(scored, false_rejection_rate),
        )
