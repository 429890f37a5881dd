"""Licence notice detection using only DataFrame operations.

A multinomial logistic regression over word unigrams and bigrams from licence texts classifies each
paragraph as a licence family or 'unknown'. A prediction is confirmed if the paragraph also contains
most of one of that family's templates. The matched words are then removed and the paragraph is
reclassified, in case it grants a second licence. The model weights are inlined as literals in a
column expression, so scanning is a single pass with no join or shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    lower,
    min_by,
    percentile,
    pmod,
    replace,
    sequence,
    size,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shopcensus.functions.logic import let
from shopcensus.llm.frames import (
    nested_literal,
    literal_dataframe,
    make_struct,
    with_fields,
)
from shopcensus.llm.licence_texts import (
    COPYRIGHT_LINE,
    CROSS_REFERENCES,
    NOTICE_SUFFIXES,
    FAMILIES,
    HARD_NEGATIVES,
    NEGATIONS,
    NOTICE_FORMS,
    NOTICE_PREFIXES,
    LicenceFamily,
)
from shopcensus.sources.scratch import materialize, short_lived

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.8

# Split on blank lines and after lines that end a sentence, so hard-wrapped lines stay together.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_WORD_BREAK = "[^a-z0-9]+"
# Evidence weight per bigram in the title of a full licence text and in a copyright line.
_TITLE_WORTH, _COPYRIGHT_WORTH = 10.0, 0.25
_WEIGHT_BUCKETS = 1024
_FAMILY_EXAMPLES, _NEGATED_EXAMPLES = 200, 3
_WORD_DROPOUT_PERCENT = 5
# One fold is held out for calibration.
_NUM_FOLDS = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_FINDINGS_SCHEMA = """array<struct<paragraph: int, family: string, probability: double, template: string,
    similarity: double, confirmed: boolean, evidence: double>>"""


def _words(text: str) -> list[str]:
    return re.sub(_WORD_BREAK, " ", text.lower()).split()


def _word_bigrams(text: str) -> list[str]:
    return sorted({" ".join(pair) for pair in pairwise(_words(text))})


def _split_paragraphs() -> Column:
    return split(coalesce("text", lit("")), _PARAGRAPH_BREAK)


def _softmax_probability(
    logits: Column, class_logit: Column, temperature: float = 1.0
) -> Column:
    def inverse_probability(target_logit: Column) -> Column:
        odds = transform(
            logits, lambda logit: exp((logit - target_logit) / temperature)
        )
        return aggregate(odds, lit(0.0), lambda acc, x: acc + x)

    return 1 / let(class_logit, inverse_probability)


class _TemplateVocabulary:
    """Licence templates per family, and the n-gram vocabulary of the templates and negative examples."""

    def __init__(self, families: Sequence[LicenceFamily]):
        self.families = families
        self.classes = [UNKNOWN, *(family.family for family in families)]
        self.templates = [
            [],
            *(
                [*family.notices(), *family.passages, *family.titles]
                for family in families
            ),
        ]
        texts = [
            *chain(*self.templates),
            *NOTICE_PREFIXES,
            *NOTICE_SUFFIXES,
            *HARD_NEGATIVES,
        ]
        texts += [*NEGATIONS, *CROSS_REFERENCES]
        self.words = sorted({word for text in texts for word in _words(text)})
        self.vocabulary = self.words + sorted(
            {bigram for text in texts for bigram in _word_bigrams(text)}
        )

    def grams(self, paragraph: Column) -> Column:
        """Extract a paragraph's distinct in-vocabulary words and the bigrams that start with them."""

        def extract_grams(words: Column) -> Column:
            def grams_at(word: Column, index: Column) -> Column:
                bigram = concat_ws(" ", word, get(words, index + 1))
                return when(word.isin(self.words), array(word, bigram))

            return array_distinct(flatten(array_compact(transform(words, grams_at))))

        normalized = replace(lower(paragraph), lit("licenc"), lit("licens"))
        return let(split(normalized, _WORD_BREAK), extract_grams)

    def _described(self, family: LicenceFamily, text: str) -> dict:
        """Return a template's bigrams (`pairs`), weight (`worth`) and words a match consumes (`spent`)."""
        words = _words(" ".join([text, *family.names, *family.identifiers]))
        weights = dict.fromkeys(family.titles, _TITLE_WORTH) | {
            COPYRIGHT_LINE: _COPYRIGHT_WORTH
        }
        consumed = sorted(set(words) - set(_words(" ".join(NOTICE_FORMS))))
        return {
            "text": text,
            "pairs": _word_bigrams(text),
            "worth": weights.get(text, 1.0),
            "spent": consumed,
        }

    def closest_template(self, grams: Column, label: Column | None = None) -> Column:
        """Return the template with the highest bigram containment in `grams`, within `label` if given."""
        by_family = zip(self.families, self.templates[1:])
        table = [
            [self._described(family, text) for text in texts]
            for family, texts in by_family
        ]
        schema = (
            "text: string, pairs: array<string>, worth: double, spent: array<string>"
        )
        by_class = nested_literal([[], *table], f"array<array<struct<{schema}>>>")

        def score_template(template: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                return make_struct(
                    similarity=overlap / size(template["pairs"]),
                    evidence=overlap * template["worth"],
                    template=template["text"],
                    spent=template["spent"],
                )

            return let(size(array_intersect(template["pairs"], grams)), build_match)

        templates = flatten(by_class) if label is None else by_class[label]
        return array_max(transform(templates, score_template))


@dataclass(frozen=True, eq=False)
class LicenceScanner:
    """A trained licence classifier with one intercept per class and one weight per n-gram and class."""

    wording: _TemplateVocabulary
    intercepts: list[float]
    weights: dict[str, list[float]]
    temperature: float
    min_probability: float

    def _logits(self, grams: Column) -> Column:
        # Spark map lookups are linear scans, so hash-bucket the weights into many small maps.
        buckets = [{} for _ in range(_WEIGHT_BUCKETS)]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % _WEIGHT_BUCKETS][gram] = weights
        table = nested_literal(buckets, "array<map<string, array<double>>>")

        def lookup_weights(gram: Column) -> Column:
            return try_element_at(
                table[(crc32(gram) % _WEIGHT_BUCKETS).cast("int")], gram
            )

        return aggregate(
            array_compact(transform(grams, lookup_weights)),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, weights: zip_with(
                acc, weights, lambda total, weight: total + weight
            ),
        )

    def _reading(self, grams: Column, paragraph_index: Column) -> Column:
        """Classify `grams`, returning the `finding` and remaining n-grams (`rest`), or null if 'unknown'."""

        def predict(logits: Column) -> Column:
            label = (array_position(logits, array_max(logits)) - 1).cast("int")
            probability = _softmax_probability(
                logits, array_max(logits), self.temperature
            )
            return when(label > 0, make_struct(label=label, probability=probability))

        def confirm(prediction: Column) -> Column:
            def build_result(best_match: Column) -> Column:
                finding = make_struct(
                    paragraph=paragraph_index,
                    family=nested_literal(self.wording.classes, "array<string>")[
                        prediction["label"]
                    ],
                    probability=prediction["probability"],
                    template=best_match["template"],
                    similarity=best_match["similarity"],
                    confirmed=best_match["similarity"] >= MIN_SIMILARITY,
                    evidence=best_match["evidence"],
                )
                consumed = best_match["spent"]
                remaining = F.filter(
                    grams, lambda gram: ~arrays_overlap(split(gram, " "), consumed)
                )
                return make_struct(finding=finding, rest=remaining)

            result = let(
                self.wording.closest_template(grams, prediction["label"]), build_result
            )
            return when(prediction["probability"] >= self.min_probability, result)

        return let(let(self._logits(grams), predict), confirm)

    def _findings(self, paragraph: Column, paragraph_index: Column) -> Column:
        """Return a paragraph's findings, reclassifying the remaining n-grams after each confirmed one.

        An unconfirmed finding is kept only if it comes from the first attempt.
        """

        def classify_remaining(acc: Column, attempt: Column) -> Column:
            def update_state(result: Column) -> Column:
                findings = acc["found"]
                finding = result["finding"]
                should_keep = finding["confirmed"] | (
                    finding.isNotNull() & (attempt == 1)
                )
                return make_struct(
                    found=when(should_keep, array_append(findings, finding)).otherwise(
                        findings
                    ),
                    rest=when(finding["confirmed"], result["rest"]),
                )

            next_state = let(self._reading(acc["rest"], paragraph_index), update_state)
            return when(acc["rest"].isNull(), acc).otherwise(next_state)

        initial_state = make_struct(
            found=array().cast(_FINDINGS_SCHEMA), rest=self.wording.grams(paragraph)
        )
        attempts = sequence(lit(1), lit(len(self.wording.families)))
        return aggregate(
            attempts, initial_state, classify_remaining, lambda acc: acc["found"]
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan every paragraph of `text` and add the `findings`, `licences` and `licence` columns.

        Each finding holds the zero-based paragraph index, the family, its probability, the closest
        template and the fraction of that template's bigrams found in the paragraph. Its `evidence`
        is the number of matched bigrams, weighted by 10 for a title and 0.25 for a copyright line.

        `licences` lists the confirmed families, most restrictive first. `licence` is the family with
        the most evidence after deduplicating findings, or 'unknown'. Ties go to the more restrictive
        family. Null or empty texts have no findings, duplicate rows get the same result, and empty
        input gives empty output. Other columns are preserved unless an added column has the same name.
        """

        def summarise(findings: Column) -> Column:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])
            classes = nested_literal(self.wording.classes, "array<string>")
            licences = array_intersect(classes, confirmed["family"])

            def score_family(family: Column, index: Column) -> Column:
                family_findings = F.filter(
                    confirmed, lambda finding: finding["family"] == family
                )
                deduplicated = array_distinct(
                    transform(
                        family_findings,
                        lambda finding: finding.dropFields("paragraph", "probability"),
                    )
                )
                total = aggregate(
                    deduplicated["evidence"], lit(0.0), lambda acc, x: acc + x
                )
                return make_struct(total=total, precedence=-index, family=family)

            licence = array_max(transform(licences, score_family))["family"]
            licence = coalesce(licence, lit(UNKNOWN))
            return make_struct(licence=licence, licences=licences, findings=findings)

        findings = flatten(transform(_split_paragraphs(), self._findings))
        return with_fields(
            docs, let(findings, summarise), ["licence", "licences", "findings"]
        )


def _sample_background(
    docs: DataFrame, vocab: _TemplateVocabulary, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` corpus paragraphs that match no template, one per hash bucket (`slot`)."""
    modulus = max(1, docs.count() // sample_size)
    sampled = docs.select("text").filter(pmod(xxhash64("text"), lit(modulus)) == 0)
    paragraphs = (
        sampled.select(explode(_split_paragraphs()).alias("prose"))
        .groupBy(pmod(F.hash("prose"), lit(sample_size)).alias("slot"))
        .agg(min_by("prose", xxhash64("prose")).alias("prose"))
    )
    best_match = let(vocab.grams(col("prose")), vocab.closest_template)
    return paragraphs.filter(best_match["similarity"] < MIN_SIMILARITY)


def _build_training_examples(
    background: DataFrame, vocab: _TemplateVocabulary, background_size: int
) -> DataFrame:
    """Build labelled examples from the background sample and augmented templates and hard negatives.

    Augmentation adds a prefix and a suffix, applies word dropout to long texts, and appends about
    half of the examples to a background paragraph. Negated notices and cross-references are
    labelled 'unknown'.
    """
    # Long passages from different families can differ by a single word, so oversample them the most.
    seeds = [
        {
            "label": label,
            "seed": text,
            "copies": _FAMILY_EXAMPLES // len(texts) + len(text) // 3,
        }
        for label, texts in enumerate([HARD_NEGATIVES, *vocab.templates[1:]])
        for text in texts
    ]
    for family in vocab.families:
        mentions = (
            form.format(name) for name in family.names for form in CROSS_REFERENCES
        )
        seeds += [{"label": 0, "seed": text, "copies": 1} for text in mentions]
        negated_fields = {"label": 0, "copies": _NEGATED_EXAMPLES, "negated": True}
        seeds += [negated_fields | {"seed": text} for text in family.notices()]
    schema = "label: int, seed: string, copies: int, negated: boolean"
    seeds = literal_dataframe(background.sparkSession, seeds, schema)

    def hash_bucket(salt: Column | int, num_buckets: int) -> Column:
        return pmod(F.hash("seed", "copy", lit(salt)), lit(num_buckets))

    words = split("seed", " ")
    is_short = size(words) < 10
    retained_words = F.filter(
        words, lambda _, i: is_short | (hash_bucket(i, 100) >= _WORD_DROPOUT_PERCENT)
    )
    negation, prefix = (
        nested_literal(texts, "array<string>")[hash_bucket(-1, len(texts))]
        for texts in (NEGATIONS, NOTICE_PREFIXES)
    )
    prefix = when(col("negated"), negation).otherwise(prefix)
    suffix = nested_literal(NOTICE_SUFFIXES, "array<string>")[
        hash_bucket(-2, len(NOTICE_SUFFIXES))
    ]
    augmented = (
        seeds.withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("slot", hash_bucket(-3, 2 * background_size))
        .join(background, "slot", "left")
        .select(
            "label",
            concat_ws(" ", "prose", prefix, retained_words, suffix).alias("prose"),
        )
    )
    return augmented.unionByName(
        background.select(lit(0).alias("label"), "prose")
    ).select(
        "label",
        (pmod(xxhash64("prose"), lit(_NUM_FOLDS)) == 0).alias("held"),
        vocab.grams(col("prose")).alias("grams"),
    )


def _calibrate(held_out: DataFrame, false_positive_rate: float) -> tuple[float, float]:
    """Return the maximum-likelihood temperature and the probability threshold from held-out examples."""
    logits = col("logits")
    log_likelihoods = [
        F.sum(log(_softmax_probability(logits, logits[col("label")], t)))
        for t in _TEMPERATURES
    ]
    temperature = max(zip(held_out.agg(*log_likelihoods).first(), _TEMPERATURES))[1]
    top_family_prob = _softmax_probability(
        logits, array_max(F.slice(logits, 2, size(logits))), temperature
    )
    (threshold,) = (
        held_out.filter("label = 0")
        .agg(percentile(top_family_prob, 1 - false_positive_rate))
        .first()
    )
    return temperature, max(0.5, threshold or 0.0)


def train_scanner(
    docs: DataFrame,
    families: Sequence[LicenceFamily] = FAMILIES,
    background_size: int = 2000,
    false_positive_rate: float = 0.005,
) -> LicenceScanner:
    """Train a scanner on the family templates, with negative examples and corpus text as 'unknown'.

    Up to `background_size` paragraphs are sampled from the `text` of `docs`, which may be empty. A
    20% held-out split is used to tune the temperature and the probability threshold below which a
    paragraph stays 'unknown'. The threshold is 0.5, or higher if more than `false_positive_rate` of
    the 'unknown' examples would reach it.
    """
    vocab = _TemplateVocabulary(families)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab.vocabulary, "grams", "features"
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    with short_lived(docs.sparkSession):
        background = materialize(
            _sample_background(docs, vocab, background_size), "background"
        )
        # The training set is small, and a single sorted partition makes the fit fast and deterministic.
        examples = _build_training_examples(
            background, vocab, background_size
        ).repartition(1)
        examples = materialize(
            examples.sortWithinPartitions("label", "grams"), "examples"
        )
        examples = vectorizer.transform(examples)
        model = regression.fit(examples.filter("NOT held"))
        held_out = model.transform(examples.filter("held"))
        held_out = held_out.withColumn("logits", vector_to_array("rawPrediction"))
        calibration = _calibrate(held_out, false_positive_rate)
    weights = dict(
        zip(vocab.vocabulary, model.coefficientMatrix.toArray().T.round(4).tolist())
    )
    intercepts = model.interceptVector.toArray().round(4).tolist()
    return LicenceScanner(vocab, intercepts, weights, *calibration)
