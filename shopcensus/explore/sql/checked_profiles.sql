SELECT * FROM shop_profiles
