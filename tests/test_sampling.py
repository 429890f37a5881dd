"""Tests for stratified sampling of the shop directory."""

import pytest
from pyspark.sql.functions import desc

from shopcensus.reports.queries import directory_survey_sample
from shopcensus.reports.regions import stratified_sample
from tests.compare import run_sql_definition
from tests.rows import table, values

# Maps each (province, tier) stratum to its (population size, expected sample size).
STRATA = {
    ("North", "mikro"): (2001, 201),
    ("North", "kecil"): (800, 200),
    ("North", "besar"): (3, 3),
    (None, "mikro"): (30, 3),
    (None, "kecil"): (1, 1),
    ("", "menengah"): (7, 7),
}


@pytest.fixture(scope="module")
def directory(spark):
    shop_strata = [
        stratum for stratum, (size, _) in STRATA.items() for _ in range(size)
    ]
    rows = [
        {
            "shop_id": shop_id,
            "provinsi": province,
            "umkm": tier,
            "annual_turnover": shop_id,
        }
        for shop_id, (province, tier) in enumerate(shop_strata)
    ]
    duplicate_profiles = [row | {"provinsi": "South"} for row in rows[:50]] + rows[-5:]
    schema = "shop_id long, num_item long, annual_turnover double, umkm string, provinsi string"
    return table(spark, schema, rows + duplicate_profiles)


def test_each_stratum_is_sampled_uniformly_at_expected_size(directory):
    sample = stratified_sample(directory).collect()
    assert (
        len({row.shop_id for row in sample})
        == len(sample)
        == sum(n for _, n in STRATA.values())
    )
    for stratum, (size, sample_size) in STRATA.items():
        stratum_rows = [row for row in sample if (row.provinsi, row.umkm) == stratum]
        assert [row[-3:] for row in stratum_rows] == [
            (size, sample_size, size / sample_size)
        ] * sample_size
    assert 80 < sum(row.shop_id < 1000 for row in sample) < 120


def test_sample_depends_only_on_seed(request, directory):
    baseline_ids = values(stratified_sample(directory), "shop_id")
    assert values(stratified_sample(directory, seed=1), "shop_id") != baseline_ids
    request.getfixturevalue("half_crowded")
    assert (
        values(stratified_sample(directory.orderBy(desc("shop_id"))), "shop_id")
        == baseline_ids
    )


def test_sample_weights_sum_to_population_size_on_dirty_data(spark, odd, shared_stages):
    directory_shops = run_sql_definition("directory_shops", odd).select(
        ["shop_id", "provinsi", "umkm"]
    )
    population = {tuple(row.values()) for row in directory_shops.to_pylist()}
    sample = directory_survey_sample(spark, odd).collect()
    assert {row[:3] for row in sample} < population
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(population))
