SELECT * FROM item_seasonal_index JOIN item_seasonal_variance USING (shop_id, item_id)
