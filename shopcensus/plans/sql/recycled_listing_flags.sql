SELECT
    *,
    c_name >= $recycled_titles
        AND c_parent_name >= $recycled_categories[1]
        AND c_sub_name >= $recycled_categories[2]
        AND c_sub_sub_name >= $recycled_categories[3] AS is_items_not_unique,
    2 * is_items_not_unique::BIGINT - 1 AS score_item_ganti2
FROM listing_variants
