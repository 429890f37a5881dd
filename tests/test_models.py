"""Tests for the models: input datasets, performance against naive baselines, and data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shopcensus import Inputs
from shopcensus.functions.dates import scrape_month
from shopcensus.models import queries, shops, titles, units
from shopcensus.settings import DEFAULTS
from shopcensus.sources import schemas
from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import FACTS_SCHEMA, make_catalog_entry, make_scrape, table, values


def check_against_definition(result, prediction_col, definition_name, input_dir):
    """Check the non-prediction columns against the SQL definition and return a pandas DataFrame."""
    result = result.toArrow()
    assert_same_rows(
        result.drop_columns(prediction_col),
        run_sql_definition(definition_name, input_dir),
    )
    assert result[prediction_col].null_count == 0
    return result.to_pandas()


def error(predicted, actual, transform=np.log1p):
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return np.sqrt(np.mean((transform(predicted) - transform(actual)) ** 2))


@pytest.mark.parametrize(
    ("model", "prediction", "cases"),
    [
        (queries.units_forecast_model, "forecast_units", "forecast_cases"),
        (queries.gap_month_model, "imputed_units", "gap_cases"),
        (queries.title_category_model, "predicted_parent", "category_cases"),
        (queries.listing_price_model, "expected_price", "price_cases"),
        (queries.shop_exit_model, "exit_risk", "exit_cases"),
    ],
)
def test_every_case_gets_a_prediction_on_dirty_data(
    spark, odd, model, prediction, cases
):
    assert len(check_against_definition(model(spark, odd), prediction, cases, odd)) > 0


def test_forecast_beats_last_month_baseline(spark, large):
    result_df = queries.units_forecast_model(spark, large)
    pdf = check_against_definition(
        result_df, "forecast_units", "forecast_cases", large
    ).dropna()
    baseline_error = error(pdf.last_units, pdf.actual_units)
    assert error(pdf.forecast_units, pdf.actual_units) < 0.85 * baseline_error


def test_imputation_beats_neighbour_mean_baseline(spark, large):
    pdf = check_against_definition(
        queries.gap_month_model(spark, large), "imputed_units", "gap_cases", large
    )
    test = pdf[pdf.split == "test"]
    baseline_error = error(test.neighbour_mean, test.actual_units)
    assert error(test.imputed_units, test.actual_units) < 0.8 * baseline_error


def test_category_classifier_beats_majority_class_baseline(spark, large):
    result_df = queries.title_category_model(spark, large)
    pdf = check_against_definition(
        result_df, "predicted_parent", "category_cases", large
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    baseline_accuracy = (test.parent_name == train.parent_name.mode()[0]).mean()
    assert (test.parent_name == test.predicted_parent).mean() > baseline_accuracy + 0.3
    assert set(pdf.predicted_parent) <= set(train.parent_name)


def test_category_classifier_handles_high_cardinality_labels(spark):
    rows = [
        make_catalog_entry(
            "2020-01-01", f"new thing{n % 301}", item_id=n, parent_name=str(n % 301)
        )
        for n in range(903)
    ]
    predictions_df = titles.predict_categories(table(spark, schemas.CATALOG, rows))
    label_pairs = set(values(predictions_df, "parent_name", "predicted_parent"))
    assert label_pairs == {(str(n), str(n)) for n in range(301)}


def test_price_model_beats_category_mean_baseline(spark, large):
    result_df = queries.listing_price_model(spark, large)
    pdf = check_against_definition(result_df, "expected_price", "price_cases", large)
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    log_prices = np.log(train.price)
    baseline = np.exp(
        test.parent_name.map(log_prices.groupby(train.parent_name).mean()).fillna(
            log_prices.mean()
        )
    )
    assert error(test.expected_price, test.price, np.log) < 0.9 * error(
        baseline, test.price, np.log
    )


def test_exit_risk_ranks_exited_shops_higher(spark, large):
    pdf = check_against_definition(
        queries.shop_exit_model(spark, large), "exit_risk", "exit_cases", large
    )
    assert pdf.exit_risk.between(0, 1).all()
    test = pdf[pdf.split == "test"]
    exited_risk = test.exit_risk[test.exited].to_numpy()
    retained_risk = test.exit_risk[~test.exited].to_numpy()
    assert (exited_risk[:, None] > retained_risk).mean() > 0.65


@pytest.mark.parametrize("crawl", ["odd", "small"])
def test_segments_cluster_shops_by_monthly_revenue_share(spark, folder, shared_stages):
    result_pdf = (
        queries.shop_segments(spark, folder)
        .toPandas()
        .set_index("shop_id")
        .sort_index()
    )
    facts_pdf = (
        run_sql_definition("clean_item_months", folder).to_pandas().query("omset > 0")
    )
    monthly_revenue = facts_pdf.pivot_table(
        "omset", "shop_id", "yearmonth", aggfunc="sum", fill_value=0
    )
    shares = monthly_revenue.div(monthly_revenue.sum(axis=1), axis=0)
    centroids = shares.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert result_pdf.revenue.to_dict() == pytest.approx(
        monthly_revenue.sum(axis=1).to_dict()
    )
    assert set(result_pdf.segment) <= set(range(6))
    assert result_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (result_pdf.distance**2).sum() < 0.7 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


def with_inflated_counters(snapshots_df, condition):
    factor = when(condition, 50).otherwise(1)
    counter_cols = ["sold", "sold_historical"]
    return snapshots_df.withColumns({name: col(name) * factor for name in counter_cols})


def test_forecast_has_no_leakage_from_target_month(spark, odd):
    snapshots_df = Inputs(spark, odd).snapshots
    inflated_df = with_inflated_counters(
        snapshots_df, scrape_month() > DEFAULTS.last_month
    )
    forecasts = (
        units.forecast_units(df, DEFAULTS.last_month)
        for df in (snapshots_df, inflated_df)
    )
    assert_same_rows(*(forecast_df.drop("actual_units") for forecast_df in forecasts))


def test_imputation_has_no_leakage_from_held_out_month(spark, odd):
    snapshots_df = Inputs(spark, odd).snapshots
    is_held_out = (scrape_month() == "202004") & (col("item_id") % 5 == 0)
    results = map(
        units.impute_units,
        (snapshots_df, with_inflated_counters(snapshots_df, is_held_out)),
    )
    april_test_filter = "split = 'test' AND yearmonth = '202004'"
    assert_same_rows(
        *(
            result_df.filter(april_test_filter).drop("actual_units")
            for result_df in results
        )
    )


def test_exit_risk_has_no_leakage_from_future_sales(spark, odd):
    snapshots_df = Inputs(spark, odd).snapshots
    inflated_df = with_inflated_counters(snapshots_df, scrape_month() > "202009")
    assert_same_rows(
        *(shops.exit_risk(df, "202009", "202101") for df in (snapshots_df, inflated_df))
    )


@pytest.mark.parametrize("key", [1, 5], ids=["one training row", "none"])
def test_models_handle_single_listing(spark, key):
    ids = {"shop_id": key, "item_id": key}
    scrapes = [
        make_scrape(f"2020-{month:02d}-05", 3, 9, **ids) for month in (9, 10, 11)
    ]
    snapshots_df = table(spark, schemas.SNAPSHOTS, scrapes)
    catalog_df = table(
        spark, schemas.CATALOG, [make_catalog_entry("2020-09-01", "", **ids)]
    )
    has_training_data = key == 1

    assert values(
        units.forecast_units(snapshots_df, "202010"), "forecast_units"
    ) == pytest.approx([3])
    assert values(units.impute_units(snapshots_df), "imputed_units") == pytest.approx(
        [3]
    )
    assert values(shops.exit_risk(snapshots_df, "202009", "202101"), "exit_risk") == [
        has_training_data or 0.5
    ]
    predicted_categories = values(
        titles.predict_categories(catalog_df), "predicted_parent"
    )
    assert predicted_categories == ["Home" if has_training_data else None]
    predicted_prices = values(
        titles.expected_prices(catalog_df, snapshots_df), "expected_price"
    )
    assert predicted_prices == [1000 if has_training_data else None]


def test_shops_with_identical_revenue_shares_get_same_segment(spark):
    facts_df = table(
        spark,
        FACTS_SCHEMA,
        [{"shop_id": shop_id, "omset": shop_id} for shop_id in (1, 2, 3)],
    )
    assert (
        values(shops.revenue_segments(facts_df), "segment", "distance") == [(0, 0)] * 3
    )
