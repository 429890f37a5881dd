WITH ranks AS (
    SELECT shop_id, rank() OVER (ORDER BY annual_turnover DESC, num_item) AS turnover_rank
    FROM directory_shops
)
SELECT * FROM shop_directory JOIN ranks USING (shop_id)
