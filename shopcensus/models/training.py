"""Shared training utilities: the train/test split and linear model fitting."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, get, lit, when, zeroifnull

_TEST_SPLIT_MODULUS = 5


def train_test_split(id_column: str) -> Column:
    """Return a deterministic split label: 'test' for ids divisible by five, otherwise 'train'."""
    return when(col(id_column) % _TEST_SPLIT_MODULUS == 0, "test").otherwise("train")


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `split` is 'train'."""
    return df.filter(col("split") == "train")


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the `features` array column, replacing nulls with 0."""
    return array(*(zeroifnull(value).cast("double") for value in features)).alias(
        "features"
    )


def _to_training_examples(train_df: DataFrame, label: Column) -> DataFrame:
    vector = array_to_vector(col("features")).alias("features")
    return train_df.select(vector, label.cast("double").alias("label"))


def _linear_predictor(coefficients: Sequence[float], intercept: float) -> Column:
    terms = (
        get("features", index) * float(weight)
        for index, weight in enumerate(coefficients)
    )
    return sum(terms, lit(intercept))


def fit_linear(train_df: DataFrame, label: Column, untrained: Column) -> Column:
    """Fit a least-squares regression of `label` on `features` in a single pass.

    Returns the prediction as a column expression, or `untrained` if `train_df` is empty.
    """
    if train_df.isEmpty():
        return untrained
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        _to_training_examples(train_df, label)
    )
    return _linear_predictor(model.coefficients.toArray(), model.intercept)


def fit_logistic(train_df: DataFrame, label: Column) -> Column:
    """Fit a logistic regression on `features` and return P(`label`), or 0.5 with no training rows."""
    if train_df.isEmpty():
        return lit(0.5)
    estimator = LogisticRegression(family="binomial", regParam=1e-2, tol=1e-4)
    model = estimator.fit(_to_training_examples(train_df, label))
    return 1 / (
        1 + exp(-_linear_predictor(model.coefficients.toArray(), model.intercept))
    )
