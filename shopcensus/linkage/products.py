"""Product matching across shops, for like-for-like price comparison.

Titles are tokenized and promotional words are removed. The brand and model codes form a title's
identity and must match exactly, which separates a product from other models and from imitations.
Each title may drop up to two of its other words, and two titles match if the remaining words are
equal and each retains most of its weight. This handles added, dropped, substituted and misspelled
words. Other titles are used only to infer brands and promotional words.

A word set is hashed as the XOR of its word hashes, so each deletion variant yields a blocking key,
and a title is linked to the smallest signature under each of its keys. This avoids pairwise title
comparisons, regardless of how many listings offer the same product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    length,
    lit,
    min_by,
    overlay,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shopcensus.columns import CATEGORY_COLS, LISTING_KEY
from shopcensus.functions.logic import all_not_null
from shopcensus.functions.text import tokenize_title
from shopcensus.linkage.history import latest_entries, with_price_at_the_time
from shopcensus.operators.components import connected_components
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.operators.joins import compact_small_table, lookup_join, union_all
from shopcensus.operators.quantiles import medians
from shopcensus.sources.scratch import materialize

# Weight of a model code relative to other words, and the share of weight a match must retain.
MODEL_CODE_WEIGHT = 4
MIN_KEPT_SHARE = 0.7
# Minimum brand length for typo-tolerant matching.
MIN_TYPO_LETTERS = 5
# A word is promotional if at least this many products, and this share of the multi-title products
# that use it, appear both with and without it.
MIN_EDITS = 3
MIN_EDIT_SHARE = 0.75
# A price is an outlier beyond this factor above or below the median, given at least MIN_PRICES.
PRICE_OUTLIER_FACTOR = 3
MIN_PRICES = 3


def _has_digit(word: Column) -> Column:
    return word.rlike(r"\p{N}")


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _is_model_code(word: Column) -> Column:
    return word.rlike(r"^\p{L}+\p{N}")


def _extract_title_words() -> Column:
    """Tokenize `name`, stripping a trailing "| seller" suffix and normalizing "X-12" to "X12"."""
    stripped_title = regexp_replace("name", r"\s\|(\s+[^\s|\p{N}]+){1,3}\s*$", "")
    return tokenize_title(regexp_replace(stripped_title, r"(?<=\p{L})-(?=\p{N})", ""))


def find_promo_words(catalog: DataFrame) -> DataFrame:
    """Return words, like "promo" or "new", that sellers add and remove without changing the product.

    Here titles count as the same product if they share their first word and model codes or, when
    they have no model code, their listing and category.
    """
    listings = (
        catalog.filter(all_not_null(*LISTING_KEY, "name"))
        .select(*LISTING_KEY, *CATEGORY_COLS, "name")
        .distinct()
    )
    model_codes = F.filter("words", _is_model_code)
    model_key = when(size(model_codes) > 0, xxhash64(get("words", 0), model_codes))
    product_key = coalesce(model_key, xxhash64(*LISTING_KEY, *CATEGORY_COLS)).alias(
        "product"
    )
    titles = (
        listings.withColumn("words", _extract_title_words())
        .select(product_key, "words")
        .distinct()
    )
    multi_title_products = (
        titles.groupBy("product").agg(count("*").alias("titles")).filter("titles > 1")
    )
    words = titles.select("product", explode("words").alias("word"))
    word_counts = lookup_join(
        words.groupBy("product", "word").count(),
        multi_title_products,
        ["product"],
        "inner",
    )
    edit_count = count_if(col("count") < col("titles"))
    is_promo = (edit_count >= MIN_EDITS) & (edit_count >= count("*") * MIN_EDIT_SHARE)
    flagged_words = word_counts.groupBy("word").agg(is_promo.alias("is_talk"))
    return flagged_words.filter(col("is_talk") & ~_has_digit(col("word"))).select(
        "word"
    )


def _words(entries: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode distinct titles into (`title` hash, `place`, `word`) rows, excluding stop words."""
    titles = entries.select("name").distinct()
    exploded_words = posexplode(_extract_title_words()).alias("place", "word")
    words = titles.select(xxhash64("name").alias("title"), exploded_words)
    return lookup_join(words, stop_words, ["word"], "left_anti")


def _infer_brands(words: DataFrame) -> DataFrame:
    """Map each `word` to its `brand`, allowing a typo. `opens` counts titles starting with the brand.

    A brand is a word that is the first digit-free word in at least half of the titles containing it.
    """
    word = col("word")
    non_numeric_words = words.filter(~_has_digit(word))
    first_words = non_numeric_words.groupBy("title").agg(
        min_by(word, "place").alias("word")
    )
    word_stats = union_all([non_numeric_words.select(word), first_words]).groupBy(word)
    first_count = count("title")
    word_stats = word_stats.agg(
        first_count.alias("opens"),
        (2 * first_count >= count("*") - first_count).alias("is_brand"),
    )

    # Symmetric delete: words one edit apart share a variant with at most one character deleted.
    positions = sequence(lit(1), length(word) + 1)
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1))
    )
    variants = when(length(word) >= MIN_TYPO_LETTERS, deletion_hashes)
    word_variants = word_stats.withColumn(
        "variant", explode(variants.otherwise(array(xxhash64(word))))
    )
    top_brand = F.max(struct("opens", word.alias("brand"))).alias("named")
    brands = word_variants.filter("is_brand").groupBy("variant").agg(top_brand)
    matches_by_word = lookup_join(word_variants, brands, ["variant"], "inner").groupBy(
        "word"
    )
    return matches_by_word.agg(F.max("named").alias("named")).select("word", "named.*")


def _build_title_signatures(words: DataFrame) -> DataFrame:
    """Compute each title's `signature`, `weight` and `optional` word hashes.

    If a title has several brands, the most frequent is used; if it has none, its first digit-free
    word is used. Without a model code, sizes and other numbers are part of the title's identity.
    """
    word = coalesce("brand", "word")
    has_digit = _has_digit(col("word"))
    brand_priority = struct("opens", -col("place"), xxhash64(word).alias("hash"))
    titles = (
        lookup_join(words, _infer_brands(words), ["word"])
        .groupBy("title")
        .agg(
            collect_set(xxhash64(word)).alias("words"),
            F.max(when(~has_digit, brand_priority))["hash"].alias("brand"),
            collect_list(when(_is_model_code(word), xxhash64(word))).alias("codes"),
            collect_list(when(has_digit, xxhash64(word))).alias("numbers"),
        )
    )
    has_code = size("codes") > 0
    numeric_hashes = when(has_code, col("codes")).otherwise(col("numbers"))
    identity_hashes = sort_array(array_append(numeric_hashes, col("brand")))
    optional_hashes = sort_array(array_except("words", identity_hashes))
    return titles.select(
        "title",
        has_code.alias("has_code"),
        aggregate(optional_hashes, xxhash64(identity_hashes), _xor).alias("signature"),
        (size("words") + (MODEL_CODE_WEIGHT - 1) * size("codes")).alias("weight"),
        optional_hashes.alias("optional"),
    )


def _filter_specific_signatures(listings: DataFrame) -> DataFrame:
    """Keep signatures with a model code or a dominant top-level category (which fees, say, lack)."""
    category_counts = listings.groupBy("signature", "has_code", "parent_name").count()
    has_dominant_category = (2 * F.max("count") >= F.sum("count")).alias("agree")
    return (
        category_counts.groupBy("signature", "has_code")
        .agg(has_dominant_category)
        .filter("has_code OR agree")
    )


def _build_signature_edges(signatures: DataFrame) -> DataFrame:
    """Build edges from each signature to the smallest signature under each of its blocking keys."""
    words = col("optional")
    weight = col("weight")
    signature = col("signature")

    def xor_with_preceding(word: Column, index: Column) -> Column:
        return transform(
            F.slice(words, 1, index), lambda preceding: _xor(word, preceding)
        )

    pair_hashes = flatten(transform(words, xor_with_preceding))
    deletion_hashes = (
        when(weight - num_deleted >= MIN_KEPT_SHARE * weight, hashes).otherwise(array())
        for num_deleted, hashes in enumerate(
            [array(lit(0).cast("long")), words, pair_hashes]
        )
    )
    blocking_keys = signatures.withColumn(
        "lost", explode(concat(*deletion_hashes))
    ).select(signature.alias("b"), _xor(signature, col("lost")).alias("key"))
    block_bounds = blocking_keys.groupBy("key").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    return (
        lookup_join(blocking_keys, block_bounds.filter("a != last"), ["key"], "inner")
        .select("a", "b")
        .distinct()
    )


def match_products(entries: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Assign a `product_id` to each listing whose title, without `stop_words`, identifies a product."""
    words = materialize(_words(entries, stop_words), "words")
    title_signatures = materialize(_build_title_signatures(words), "titles")
    listing_titles = entries.select(
        *LISTING_KEY, "parent_name", xxhash64("name").alias("title")
    )
    listings = lookup_join(listing_titles, title_signatures, ["title"], "inner")
    specific_signatures = materialize(
        _filter_specific_signatures(listings).select("signature"), "signatures"
    )
    distinct_signatures = title_signatures.select(
        "signature", "weight", "optional"
    ).distinct()
    components = connected_components(
        _build_signature_edges(
            distinct_signatures.join(specific_signatures, "signature")
        )
    )
    products = specific_signatures.join(
        components.withColumnRenamed("node", "signature"), "signature", "left"
    )
    return lookup_join(listings, products, ["signature"], "inner").select(
        *LISTING_KEY, coalesce("component", "signature").alias("product_id")
    )


def compare_product_prices(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each titled listing to a product and compare its price with the product's median.

    The product columns are null where the latest title does not identify a product.
    """
    latest = with_price_at_the_time(latest_entries(catalog, ["name"]), snapshots)
    entries = materialize(
        latest.select(*LISTING_KEY, "parent_name", "name", "price"), "entries"
    )
    products = match_products(
        entries, materialize(compact_small_table(find_promo_words(catalog)), "words")
    )
    listings = materialize(
        entries.join(products, LISTING_KEY, "left"), "product_listings"
    )

    matched = listings.filter(all_not_null("product_id"))
    product_counts = matched.groupBy("product_id").agg(
        count("*").alias("product_listings"),
        count_distinct("shop_id").alias("product_shops"),
        count("price").alias("prices"),
    )
    median_prices = medians(
        matched, SkewAwareGroups.measure(matched, ["product_id"]), "price"
    )
    product_stats = product_counts.join(
        median_prices.withColumnRenamed("price", "product_price"), "product_id"
    )
    price_ratio = col("price") / col("product_price")
    is_in_range = price_ratio.between(1 / PRICE_OUTLIER_FACTOR, PRICE_OUTLIER_FACTOR)
    is_outlier = (col("prices") >= MIN_PRICES) & ~is_in_range
    return (
        lookup_join(listings, product_stats, ["product_id"])
        .withColumns(
            {"price_ratio": price_ratio, "is_odd_price": is_outlier.eqNullSafe(True)}
        )
        .drop("prices")
    )
