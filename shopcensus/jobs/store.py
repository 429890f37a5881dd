"""Recurring job that applies a delivery end to end, from snapshots to the published directory."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shopcensus.columns import SCRAPE_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.jobs import deliveries, profiles
from shopcensus.jobs.build import StaleTableError
from shopcensus.plans.census import Census
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import CENSUS_INPUTS, Inputs
from shopcensus.sources.scratch import materialize, short_lived
from shopcensus.sources.tables import Table, is_bulk

_UPDATE_INPUTS = ("snapshot_delivery", "catalog_delivery", "profile_recrawls")


def _load_census_from_store(
    spark: SparkSession, store: str, settings: Settings
) -> Census:
    """Build a census from the store's tables, reusing the stored monthly sales."""
    stored_inputs = Inputs(
        spark,
        listing_snapshots=deliveries.snapshot_table(spark, store).read(),
        listing_catalog=deliveries.catalog_table(spark, store).read(),
        shop_profiles=profiles.profile_table(spark, store).read(),
    )
    census = Census(stored_inputs, settings)
    census.use_stored("monthly_sales", deliveries.sales_table(spark, store).read())
    return census


def initialize_store(inputs: Inputs, store: str, settings: Settings = DEFAULTS) -> None:
    """Create any missing snapshot, catalog, sales, profile and directory tables in the store.

    A store's settings are immutable, because an incremental update recomputes only some items.
    """
    inputs.check(*CENSUS_INPUTS)
    spark = inputs.spark
    initial_loaders = {
        deliveries.snapshot_table: lambda: inputs.snapshots,
        deliveries.catalog_table: lambda: inputs.catalog,
        deliveries.sales_table: lambda: Census(inputs, settings).monthly_sales,
        profiles.profile_table: lambda: profiles.to_initial_profiles(inputs.profiles),
        deliveries.directory_table: lambda: _load_census_from_store(
            spark, store, settings
        ).shop_directory,
    }
    listing_table_factories = (
        deliveries.snapshot_table,
        deliveries.catalog_table,
        deliveries.sales_table,
    )
    for table_factory, load_rows in initial_loaders.items():
        table = table_factory(spark, store)
        if not table.exists():
            in_place = table_factory in listing_table_factories and is_bulk(
                inputs.snapshots
            )
            with short_lived(spark):
                table.create(load_rows(), settings.to_json(), in_place)
        elif Settings.from_json(table.note()) != settings:
            raise StaleTableError(f"{table.path} was built with other settings")


def update_store(
    inputs: Inputs, store: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the deliveries and recrawls to all tables and return the per-shop change report.

    A new store is first initialized from the other inputs. An interrupted run is safe to retry. The
    report is written to `<store>/changes` before the directory is updated, so a rerun returns the
    same report.
    """
    inputs.check(*_UPDATE_INPUTS)
    initialize_store(inputs, store, settings)
    spark, delivery = inputs.spark, inputs.delivery
    update_id = sha256(
        " ".join(map(inputs.fingerprint, _UPDATE_INPUTS)).encode()
    ).hexdigest()[:16]
    report_table = Table(spark, f"{store}/changes/{update_id}")

    with short_lived(spark):
        snapshot_table = deliveries.snapshot_table(spark, store)
        affected_snapshots = snapshot_table.near(
            delivery.filter(all_not_null(*SCRAPE_KEY))
        )
        sales_table = deliveries.sales_table(spark, store)
        deliveries.refresh_monthly_sales(
            sales_table, affected_snapshots, delivery, settings
        )
        deliveries.upsert_delivery(
            snapshot_table, delivery, f"{store}/quarantine/snapshots"
        )
        catalog_table = deliveries.catalog_table(spark, store)
        deliveries.upsert_delivery(
            catalog_table, inputs.catalog_delivery, f"{store}/quarantine/catalog"
        )
        profiles.upsert_profiles(
            profiles.profile_table(spark, store),
            inputs.recrawls,
            f"{store}/quarantine/profiles",
        )
        directory_table = deliveries.directory_table(spark, store)
        directory = materialize(
            _load_census_from_store(spark, store, settings).shop_directory, "directory"
        )
        if not report_table.exists():
            report_table.create(
                deliveries.diff_directories(directory_table.read(), directory)
            )
        deliveries.sync_directory(directory_table, directory)
    return report_table.read()
