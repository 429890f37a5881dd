-- Each shop of the directory once, in its home province.
SELECT shop_id, num_item, annual_turnover, umkm, min(provinsi) AS provinsi
FROM shop_directory
GROUP BY ALL
