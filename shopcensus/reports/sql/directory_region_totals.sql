WITH shops AS (
    SELECT DISTINCT ON (shop_id) *
    FROM shop_directory
    ORDER BY provinsi NULLS LAST, kabupaten NULLS LAST, kecamatan NULLS LAST
)
SELECT
    (3 - bit_count(grouping(provinsi, kabupaten, kecamatan)))::INT AS depth,
    provinsi, kabupaten, kecamatan,
    coalesce(shops.umkm, 'all') AS umkm,
    count(*) AS shops,
    sum(num_item)::BIGINT AS num_item,
    sum(annual_turnover) AS turnover,
    median(annual_turnover) AS median_turnover
FROM shops
GROUP BY ROLLUP (provinsi, kabupaten, kecamatan), ROLLUP (shops.umkm)
HAVING count(*) > 0
