SELECT shop_id, provinsi, kabupaten, kecamatan, tipe_toko FROM shop_profiles
