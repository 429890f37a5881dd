SELECT * FROM shop_turnover JOIN shop_profiles USING (shop_id)
