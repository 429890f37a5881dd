SELECT
    shop_id,
    count(DISTINCT item_id) AS num_item,
    sum(omset) AS annual_turnover,
    CASE
        WHEN sum(omset) <= $tier_bounds[1] THEN 'mikro'
        WHEN sum(omset) <= $tier_bounds[2] THEN 'kecil'
        WHEN sum(omset) <= $tier_bounds[3] THEN 'menengah'
        ELSE 'besar'
    END AS umkm
FROM clean_item_months
GROUP BY shop_id
