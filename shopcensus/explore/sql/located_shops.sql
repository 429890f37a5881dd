SELECT shop_id, scrapes, min(provinsi) AS provinsi
FROM busiest_shops
JOIN shop_profiles USING (shop_id)
GROUP BY ALL
