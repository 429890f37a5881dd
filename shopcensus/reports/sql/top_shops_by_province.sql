SELECT
    provinsi,
    row_number() OVER (PARTITION BY provinsi ORDER BY annual_turnover DESC, num_item, shop_id)::INT
        AS shop_rank,
    shop_id, num_item, annual_turnover, umkm,
    annual_turnover / nullif(sum(annual_turnover) OVER (PARTITION BY provinsi), 0) AS turnover_share
FROM directory_shops
QUALIFY shop_rank <= 10
