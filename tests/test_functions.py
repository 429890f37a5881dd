"""Test the column expressions against Python reference implementations."""

import calendar
import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, expr

from shopcensus.functions import dates, exact, text
from tests.rows import at, table, values


def round_half_up(value: Fraction, places: int) -> float:
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return math.copysign(scaled / 10**places, value)


def test_day_counts_match_utc_calendar_in_python_and_sql(spark):
    timestamps = [
        at("2019-12-31 23:59:59.999999") + timedelta(hours=12 * n) for n in range(900)
    ]
    timestamps += [at("1969-12-31 23:59:59.5"), at("1900-03-01"), at("2000-03-01")]
    df = table(spark, "t timestamp", [{"t": ts} for ts in timestamps])
    dates.register_sql_functions(spark)
    input_columns = {
        "days_in_month": "d",
        "days_in_cur_month": "t",
        "days_in_prev_month": "t",
        "days_elapsed": "t",
    }
    day_counts_df = df.withColumn("d", dates.utc_date("t")).select(
        "t",
        dates.month_key("d").alias("month"),
        array(
            *(getattr(dates, name)(column) for name, column in input_columns.items())
        ).alias("python"),
        array(
            *(expr(f"{name}({column})") for name, column in input_columns.items())
        ).alias("sql"),
    )
    for ts, month, python_counts, sql_counts in values(
        day_counts_df, *day_counts_df.columns
    ):
        month_days = calendar.monthrange(ts.year, ts.month)[1]
        prev_month_days = (ts - timedelta(days=ts.day)).day
        assert month == f"{ts:%Y%m}"
        assert (
            python_counts
            == sql_counts
            == [month_days, month_days, prev_month_days, ts.day - 1]
        )


def exact_index_variance(months, places):
    non_null = [
        (Fraction(str(value)), weight) for value, weight in months if value is not None
    ]
    total = sum(value * weight for value, weight in non_null)
    if total == 0:
        return None
    indexes = [
        value * len(months) / total for value, weight in non_null for _ in range(weight)
    ]
    mean = sum(indexes) / len(indexes)
    return round_half_up(
        sum((index - mean) ** 2 for index in indexes) / len(indexes), places
    )


@pytest.mark.parametrize(("places", "weighted"), [(2, False), (5, True)])
def test_index_variance_rounding_matches_exact_arithmetic(spark, places, weighted):
    rng = random.Random(0)
    series = [
        [rng.choice([None, -1, *range(6)]) for _ in range(n % 12 + 1)]
        for n in range(1500)
    ]
    # Exact rounding ties, from fractions up to values whose squares overflow every integer type.
    series += [
        [x, x, 2 * x] for x in (0.1, 0.7, 1, 3, 10**7 + 1, 10**15 + 1, 1e18, 1e30)
    ]
    # Near-ties that double precision cannot distinguish from an exact tie.
    series += [[10**15, 10**15, 2 * 10**15 + offset] for offset in (-1, 1)]
    series += [
        [x, x, math.nextafter(2 * x, target)]
        for x in (0.1, 1234.56, 1e-9, 1e30)
        for target in (0, 9e99)
    ]
    cases = [
        [(value, rng.randint(1, 3) if weighted else 1) for value in sample]
        for sample in series
    ]
    rows = [
        {"key": key, "value": None if value is None else float(value), "weight": weight}
        for key, months in enumerate(cases)
        for value, weight in months
    ]
    variance = exact.index_variance(
        col("value"), places, col("weight") if weighted else None
    )
    actual_df = (
        table(spark, "key long, value double, weight long", rows)
        .groupBy("key")
        .agg(variance)
    )
    assert dict(actual_df.collect()) == {
        key: exact_index_variance(months, places) for key, months in enumerate(cases)
    }


def test_range_percent_rounding_matches_exact_arithmetic(spark):
    pairs = [(low, high) for high in (800, 4_000, 20_000) for low in range(-50, 1_100)]
    pairs += [(low / 100, 40) for low in range(1, 400)] + [(399e13, 2e17)]
    pairs += [(5.005000000001, 100), (1.995000000001, 100)]
    pairs += [
        (math.nextafter(low, target), 100)
        for low in (5.005, 1.995, -0.005)
        for target in (-9, 9)
    ]
    df = table(
        spark, "low double, high double", [{"low": a, "high": b} for a, b in pairs]
    )
    ranges_df = df.withColumn("percent", exact.range_percent(col("low"), col("high")))
    for low, high, percent in ranges_df.collect():
        assert percent == round_half_up(
            (1 - Fraction(str(low)) / Fraction(str(high))) * 100, 2
        )


@pytest.mark.parametrize(
    ("title", "tidied", "words"),
    [
        ("  Big   POT ", "big pot", ["big", "pot"]),
        ("CAFÉ\tcafé", "cafÉ\tcafé", ["cafe"]),
        (
            "[ＳＡＬＥ] 🔥 x-12 新品",
            "[ＳＡＬＥ] 🔥 x-12 新品",
            ["sale", "x", "12", "新品"],
        ),
        ("", "", []),
        (None, None, None),
    ],
)
def test_titles_are_normalized_and_tokenized(spark, title, tidied, words):
    titles_df = table(spark, "name string", [{"name": title}])
    actual_df = titles_df.select(
        text.normalize_title("name"), text.tokenize_title("name")
    )
    assert actual_df.first() == (tidied, words)
