"""Brute-force checks of connected components and product matching, and listing history edge cases."""

import random
from collections import defaultdict

import pytest
from shopcensus.linkage import products, queries
from shopcensus.operators import components
from shopcensus.sources import schemas
from tests.plans import spark_settings
from tests.rows import at, make_catalog_entry, make_scrape, table, values


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def partition(labels):
    nodes_by_label = defaultdict(set)
    for node, label in labels.items():
        nodes_by_label[label].add(node)
    return {frozenset(group) for group in nodes_by_label.values()}


@pytest.mark.parametrize("edges_at_once", ["1", "10000"])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, edges_at_once
):
    rng = random.Random(5)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 400)
    graphs = {
        1: list(zip(chain, chain[1:])),
        2: [(500, leaf) for leaf in range(1000)] + [(2000, 2000)],
        None: [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] * 2,
    }
    rows = [
        {"shop_id": shop_id, "a": a, "b": b}
        for shop_id, edges in graphs.items()
        for a, b in edges
    ]
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once}
    ):
        edges_df = table(spark, "shop_id long, a long, b long", rows).coalesce(4)
        result_df = components.connected_components(edges_df, ["shop_id"])
    labels = {
        shop_id: reference_connected_components(edges)
        for shop_id, edges in graphs.items()
    }
    expected = {
        (shop_id, *node_label)
        for shop_id in labels
        for node_label in labels[shop_id].items()
    }
    actual = values(result_df, "shop_id", "node", "component")
    assert len(actual) == len(expected)
    assert set(actual) == expected


def get_product_clusters(spark, titles):
    entries = [
        make_catalog_entry(None, title, item_id=item_id)
        for item_id, title in enumerate(titles)
    ]
    stop_words_df = table(spark, "word string", [{"word": "promo"}])
    result_df = products.match_products(
        table(spark, schemas.CATALOG, entries), stop_words_df
    )
    return partition(dict(values(result_df, "item_id", "product_id")))


def test_product_matching_equals_all_pairs_comparison(spark):
    rng = random.Random(2)
    vocabulary = (
        "pot pan lid red blue slim wide steel tall cast iron oval flat deep".split()
    )
    brand_code_pairs = [
        (brand, code)
        for brand in ("acme", "zenit")
        for code in ("x12", "x13", "1kg", "")
    ]
    titles = [
        (rng.choice(brand_code_pairs), set(rng.sample(vocabulary, rng.randint(0, 8))))
        for _ in range(200)
    ]

    def is_match(left, right):
        (brand, code), overlap = left[0], len(left[1] & right[1])
        match_weight = overlap + 1 + {"": 0, "1kg": 1}.get(code, 4)
        mismatches = max(len(left[1]), len(right[1])) - overlap
        return (
            right[0] == (brand, code)
            and mismatches <= 2
            and match_weight >= 0.7 * (match_weight + mismatches)
        )

    edges = [
        (a, b) for a in range(200) for b in range(200) if is_match(titles[a], titles[b])
    ]
    expected = partition(reference_connected_components(edges))
    assert len(brand_code_pairs) < len(expected) < 150
    assert (
        get_product_clusters(
            spark,
            [" ".join(["promo", *brand_code, *words]) for brand_code, words in titles],
        )
        == expected
    )


def test_reworded_titles_match_unless_model_or_brand_differs(spark):
    reworded_titles = [
        "Acmeco steel coffee mill X12",
        "Acmeco steel coffee grinder X12",
        "Acmeco steel cofee mill X-12",
        "Acmeco steel coffee mill X12 original import",
        "Acmeco steel coffee mill X12 genuine | Corner Shop",
        "x12 coffee mill, steel, Acemco",
    ]
    other_titles = [
        "Acmeco steel coffee mill X13",
        "Zenit steel coffee mill X12",
        "Acme X12",
        "Acme X12",
    ]
    expected = [range(6), [6], [7], [8, 9]]
    assert get_product_clusters(spark, reworded_titles + other_titles) == set(
        map(frozenset, expected)
    )


def test_title_listed_in_many_categories_is_excluded_from_matching(spark):
    listings = [("Extra shipping fee", parent) for parent in "ABC"]
    listings += [("Acme steel mill", parent) for parent in "AAB"]
    entries = [
        make_catalog_entry(None, name, parent_name=parent, item_id=n)
        for n, (name, parent) in enumerate(listings)
    ]
    stop_words_df = table(spark, "word string", [])
    result_df = products.match_products(
        table(spark, schemas.CATALOG, entries), stop_words_df
    )
    assert partition(dict(values(result_df, "item_id", "product_id"))) == {
        frozenset({3, 4, 5})
    }


def test_price_outliers_are_flagged_against_same_product_in_other_shops(spark):
    offers = {
        1: ("Acme café mill X12", 100),
        2: ("[PROMO] ACME Cafe mill  x12 🔥", 110),
        3: ("X12 mill, Acme cafe (steel)", 9_000),
        4: ("Acme café mill X12", None),
        5: ("Acme café mill X13", 500),
        6: ("Custom order", 5),
    }
    entries = [
        make_catalog_entry("2020-03-01", name, shop_id=shop_id)
        for shop_id, (name, _) in offers.items()
    ]
    scrapes = [
        make_scrape("2020-03-09", 1, 1, shop_id=shop_id, price=offers[shop_id][1])
        for shop_id in offers
    ]
    entries += [
        make_catalog_entry("2020-01-01", f"{offers[shop_id][0]} promo", shop_id=shop_id)
        for shop_id in (1, 5, 6)
    ]
    scrapes += [make_scrape("2020-01-09", 1, 1, shop_id=1, price=1)] * 3
    result_df = products.compare_product_prices(
        table(spark, schemas.CATALOG, entries), table(spark, schemas.SNAPSHOTS, scrapes)
    )
    assert values(
        result_df, "shop_id", "product_shops", "product_price", "is_odd_price"
    ) == [
        (1, 4, 110, False),
        (2, 4, 110, False),
        (3, 4, 110, True),
        (4, 4, 110, False),
        (5, 1, 500, False),
        (6, 1, 5, False),
    ]


def test_matched_listings_have_similar_prices_on_realistic_data(spark, small):
    result_pdf = queries.same_product_matching(spark, small).toPandas()
    assert not result_pdf.duplicated(["shop_id", "item_id"]).any()
    prices = (
        result_pdf[result_pdf.product_shops > 1]
        .dropna(subset="price")
        .groupby("product_id")
        .price
    )
    price_ratios = (prices.max() / prices.min())[prices.count() > 1]
    assert len(price_ratios) > 20
    assert price_ratios.median() < 1.5
