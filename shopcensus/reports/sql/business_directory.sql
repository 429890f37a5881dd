WITH businesses AS (
    SELECT
        group_id,
        count(*) AS shops,
        sum(num_item)::BIGINT AS num_item,
        sum(annual_turnover) AS turnover,
        arg_max(umkm, annual_turnover) AS largest_shop_umkm
    FROM directory_shops
    JOIN linked_shop_groups USING (shop_id)
    GROUP BY group_id
)
SELECT
    * EXCLUDE (largest_shop_umkm),
    (SELECT arg_min(tier, bound) FROM size_tiers WHERE turnover <= bound) AS umkm,
    largest_shop_umkm
FROM businesses
