SELECT * FROM checked_catalog SEMI JOIN counter_readings USING (shop_id, item_id)
