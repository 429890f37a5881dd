"""Synthetic marketplace data with far more quality issues than a real crawl. All names are fake."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopcensus.columns import CATEGORY_COLS, LOCATION_COLS
from shopcensus.sources.inputs import TABLE_SCHEMAS

CATEGORIES = [
    ("Home", "Pots", "Steel"),
    ("Home", "Pots", "Other"),
    ("Home", "Lamps", None),
    ("home", "Pots ", ""),
    ("Café", "Beans", "Other"),
    ("Café", "Mills", "Hand"),
    ("Toys", "Kites", "Ｓilk"),
    ("Toys", "Kites", "🪁"),
]
PLACES = [
    ("North", "Hill", "Old Town"),
    ("North", "Vale", "Old Town"),
    ("NORTH ", "", "Port"),
]
PLACES += [("South", "Bay", "Port"), (None, "Bay", None)]
SHOP_NAMES = [
    'The "Best", Shop',
    "back\\slash",
    "two\nlines",
    " padded ",
    "",
    "🔥 deals",
]
START = datetime(2019, 12, 1, tzinfo=timezone.utc)
DELIVERY_START = datetime(2021, 2, 1, tzinfo=timezone.utc)


def _generate_listing_scrapes(
    rng: random.Random, shop_id: int, item_id: int
) -> list[dict]:
    """Generate one listing's scrapes, each with both the snapshot and catalog columns."""
    category = rng.choice(CATEGORIES[:1] * 3 + CATEGORIES)
    title = f"Thing {rng.randrange(170)}"
    price = rng.randrange(4_000, 9_000) * 25.25
    demand = rng.choice([0, 1, 2, 3, 5, 8]) * 10 ** (shop_id % 4)
    scenario = rng.choice(
        ["steady"] * 9 + ["recycled", "drifting", "baiting", "one-off", "brief"]
    )
    if shop_id % 13 == 5:
        scenario = "recycled"
    if scenario == "baiting":
        category = ("Toys", "Solo", str(item_id))
    timestamp = START + timedelta(days=rng.choice([0, 0, 0, 70, 280]))
    lifetime_sold = 1
    scrapes = []
    end = timestamp + timedelta(days=70 if scenario == "brief" else 450)
    while (
        timestamp := timestamp
        + timedelta(seconds=rng.choice([1800, rng.uniform(1, 4e6)]))
    ) < end:
        if (
            timestamp.month == 8
            and rng.random() < 0.9
            or timestamp > DELIVERY_START + timedelta(days=27)
        ):
            continue
        sold = (
            demand
            * rng.randrange(2, 6)
            * (scenario != "one-off" or timestamp.month == 4)
        )
        lifetime_sold = rng.choices([lifetime_sold + sold, sold, 0, -1], [90, 2, 1, 1])[
            0
        ]
        if scenario in ("recycled", "drifting") and rng.random() < 0.25:
            category = rng.choice(CATEGORIES)
            title = f"Thing {rng.randrange(900)}" if scenario == "recycled" else title
        is_bait_price = scenario == "baiting" and timestamp.month == 3
        scrapes.append(
            dict(zip(CATEGORY_COLS, category))
            | {"shop_id": shop_id, "item_id": item_id, "scraper_timestamp": timestamp}
            | {"sold": sold, "sold_historical": lifetime_sold}
            | {
                "price": (
                    price / 2 ** (4 + item_id % 3)
                    if is_bait_price
                    else price + rng.choice([0, 0, 500])
                )
            }
            | {
                "name": rng.choices(
                    [title, f" {title.upper()}  ", "", " "], [60, 2, 1, 1]
                )[0]
            }
        )
    return scrapes


def _generate_shop_profile(rng: random.Random, shop_id: int) -> dict:
    return dict(zip(LOCATION_COLS, rng.choice(PLACES))) | {
        "shop_id": shop_id,
        "username": f"seller{shop_id}",
        "name": rng.choice(SHOP_NAMES),
        "tipe_toko": rng.choice(["regular", "official"]),
        "scraper_timestamp": DELIVERY_START + timedelta(days=rng.randrange(3)),
    }


def _add_duplicates_and_nulls(
    rng: random.Random, rows: list[dict], null_rate: float
) -> list[dict]:
    """Return the rows in random order, with 10% duplicated and random values set to null."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(with_duplicates)
    return [
        {k: None if rng.random() < null_rate else v for k, v in row.items()}
        for row in with_duplicates
    ]


def _generate_crawl_lines(rng: random.Random, scrapes: list[dict]) -> list[dict]:
    corruptions = [{}] * 12 + [
        {"sold": "1.2k"},
        {"item_id": 2**64},
        {"scraper_timestamp": "today"},
    ]
    lines = [
        json.dumps(row | rng.choice(corruptions), default=datetime.isoformat)
        for row in scrapes
    ]
    lines += ["", "[]", lines[0][:40], lines[0]]
    return [
        {
            "line_id": line_id,
            "file_name": f"crawl-{line_id // 50}.jsonl",
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. Shop 3 has a third of the listings; some item IDs span two shops."""
    rng = random.Random(seed)
    listings = {(rng.choice([3, *rng.choices(range(60), k=2)]), n) for n in range(240)}
    listings |= {(rng.randrange(60), rng.randrange(240)) for _ in range(15)}
    scrapes = [
        row
        for shop_id, item_id in sorted(listings)
        for row in _generate_listing_scrapes(rng, shop_id, item_id)
    ]
    historical = [row for row in scrapes if row["scraper_timestamp"] < DELIVERY_START]
    late_arrivals = [
        row | {"sold": 0, "sold_historical": 0} for row in rng.sample(historical, 40)
    ]
    late_arrivals += rng.sample(historical, 150) + [
        row for row in historical if row["shop_id"] == 7
    ]
    recent = [row for row in scrapes if row["scraper_timestamp"] >= DELIVERY_START]
    snapshots = [
        row for row in historical if row["shop_id"] != 7 and rng.random() < 0.95
    ]
    catalog = [row for row in historical if row["item_id"] % 11 and rng.random() < 0.5]
    profiles = [
        _generate_shop_profile(rng, shop_id)
        for shop_id in [*range(2, 66), 3, 10, 20, 30]
    ]
    return {
        "listing_snapshots": _add_duplicates_and_nulls(rng, snapshots, 0.01),
        "listing_catalog": _add_duplicates_and_nulls(rng, catalog, 0.02),
        "shop_profiles": _add_duplicates_and_nulls(rng, profiles, 0.05),
        "snapshot_delivery": _add_duplicates_and_nulls(
            rng, late_arrivals + recent, 0.02
        ),
        "profile_recrawls": _add_duplicates_and_nulls(
            rng, [_generate_shop_profile(rng, n // 2) for n in range(90, 150)], 0.1
        ),
        "crawl_lines": _generate_crawl_lines(
            rng, _add_duplicates_and_nulls(rng, historical[:150], 0.05)
        ),
        "catalog_delivery": _add_duplicates_and_nulls(
            rng, late_arrivals + recent, 0.02
        ),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
