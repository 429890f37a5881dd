import copy
from functools import cache

import pytest
from pyspark.sql.functions import xxhash64

from shopcensus import Census, Inputs
from shopcensus.operators import groups
from shopcensus.session import get_spark_session
from tests.market import generate_edge_case_tables, write_tables
from tests.plans import spark_settings
from tests.samples import sample_folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Return the directory of a small, realistic crawl dataset."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large():
    """Return the directory of a crawl dataset large enough to evaluate models and sketches."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return the directory of a synthetic crawl dataset with edge cases and invalid records."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return the directory of a crawl dataset whose tables are all empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(request, crawl):
    """Return the directory of the dataset fixture named by the test's `crawl` parameter."""
    return request.getfixturevalue(crawl)


@pytest.fixture(scope="session")
def screened_census(spark):
    """Return a Census factory that computes the expensive early stages once per dataset."""

    @cache
    def get_cached_census(data_dir):
        census = Census(Inputs(spark, data_dir))
        census.stored("active_items")
        return census

    return lambda data_dir: copy.copy(get_cached_census(data_dir))


@pytest.fixture
def shared_stages(monkeypatch, screened_census):
    """Patch `Census.of` so that queries reuse the stages cached by `screened_census`."""
    monkeypatch.setattr(Census, "of", lambda spark, data_dir: screened_census(data_dir))


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test tables keep multiple partitions."""
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def half_crowded(monkeypatch, many_slices):
    """Route half of all groups through the code path for skewed keys."""
    monkeypatch.setattr(groups, "find_crowded", lambda df, keys: xxhash64(*keys) > 0)
