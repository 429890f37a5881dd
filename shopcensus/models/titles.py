"""Predict a listing's category and price from the words in its title.

The category model is a word count table joined to the titles, so it scales to any number of words
and categories. The price model uses feature hashing to get a fixed number of features.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    to_json,
    when,
)

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.functions.text import tokenize_title
from shopcensus.linkage.history import latest_entries, with_price_at_the_time
from shopcensus.models.training import train_test_split, training_rows
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize

NUM_HASH_FEATURES = 2**15
# Jelinek-Mercer smoothing: weight of a word's corpus frequency versus its category frequency.
_SMOOTHING = 0.5
# Ridge penalty, expressed as a pseudo-count of listings in which a word has no effect on price.
_PRIOR_LISTINGS = 10


def _hash_terms(df: DataFrame, terms: Column, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")


def _to_fixed_point(log_odds: Column) -> Column:
    """Convert to fixed point so sums are order-independent and equal titles get equal scores."""
    return F.round(log_odds * 1e6).cast("long")


def _argmax_label(score_col: str) -> Column:
    return F.max(struct(score_col, "label"))["label"]


def _word_log_likelihood_ratios(train_df: DataFrame) -> DataFrame:
    """Compute the `evidence` and label `prior` for each observed (`word`, `label`) pair.

    Evidence is the log-likelihood ratio against a label never seen with the word, a baseline that
    is the same for all such labels. Among labels that share no word with a title, only the most
    frequent can therefore win. It is stored under the empty word, a sentinel added to every title.
    """
    label_words = train_df.selectExpr("parent_name AS label", "explode(words) AS word")
    counts = materialize(label_words.groupBy("label", "word").count(), "word_counts")
    prior = _to_fixed_point(log(F.sum(when(col("word") == "", col("count")))))
    label_totals = counts.groupBy("label").agg(
        F.sum("count").alias("in_label"), prior.alias("prior")
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    total, majority_label = label_totals.agg(
        F.sum("in_label"), _argmax_label("prior")
    ).first()
    lift = col("count") / col("in_label") * lit(total) / col("of_word")
    evidence = _to_fixed_point(log1p(lift * (1 / _SMOOTHING - 1))) * (
        col("word") != ""
    ).cast("int")
    return (
        lookup_join(lookup_join(counts, label_totals, ["label"]), word_totals, ["word"])
        .filter((col("word") != "") | (col("label") == lit(majority_label)))
        .select("word", "label", "prior", evidence.alias("evidence"))
    )


def predict_categories(catalog: DataFrame) -> DataFrame:
    """Return each listing's actual top-level category and a naive Bayes prediction from its title.

    Listings without a category are assigned to the 'unlabelled' split.
    """
    split = when(col("parent_name") != "", train_test_split("item_id")).otherwise(
        "unlabelled"
    )
    listing_cols = [*LISTING_KEY, "parent_name", "split"]
    entries = latest_entries(catalog, ["name"]).withColumn("split", split)
    words = array_append(tokenize_title("name"), "").alias("words")
    examples = materialize(entries.select(*listing_cols, words), "titles")
    word_scores = materialize(
        _word_log_likelihood_ratios(training_rows(examples)), "evidence"
    )
    return (
        lookup_join(
            examples.select(*listing_cols, explode("words").alias("word")),
            word_scores,
            ["word"],
        )
        .groupBy(*listing_cols, "label")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy(*listing_cols)
        .agg(_argmax_label("score").alias("predicted_parent"))
    )


def expected_prices(
    catalog: DataFrame, snapshots: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Return each listing's price as of its latest title, along with the predicted price.

    The model is a ridge regression of log price on the title words and category path nodes.
    """
    entries = with_price_at_the_time(
        latest_entries(catalog, ["name", "parent_name"]), snapshots
    )
    category_nodes = (
        to_json(array(*CATEGORY_COLS[: depth + 1]))
        for depth in range(len(CATEGORY_COLS))
    )
    terms = concat(tokenize_title("name"), array(*category_nodes))
    listings = _hash_terms(
        entries.filter(all_not_null("price")), terms, num_features
    ).select(
        *LISTING_KEY,
        "parent_name",
        train_test_split("item_id").alias("split"),
        "price",
        "features"
    )
    examples = materialize(listings, "priced_titles")
    train_df = training_rows(examples).withColumn("label", log("price"))
    train_count, min_price, max_price = train_df.agg(
        count("*"), F.min("price"), F.max("price")
    ).first()
    expected_price = lit(None).cast("double")
    if train_count:
        estimator = LinearRegression(
            solver="l-bfgs",
            regParam=_PRIOR_LISTINGS / train_count,
            standardization=False,
            tol=1e-3,
        )
        examples = estimator.fit(train_df).transform(examples)
        expected_price = least(
            greatest(exp("prediction"), lit(min_price)), lit(max_price)
        )
    return examples.select(
        *LISTING_KEY,
        "parent_name",
        "split",
        "price",
        expected_price.alias("expected_price")
    )
