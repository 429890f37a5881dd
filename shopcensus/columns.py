"""Key columns and column groups shared across the library."""

SHOP_KEY = ["shop_id"]
ITEM_KEY = ["item_id"]
LISTING_KEY = ["shop_id", "item_id"]
SCRAPE_KEY = [*LISTING_KEY, "scraper_timestamp"]
CATEGORY_COLS = ["parent_name", "sub_name", "sub_sub_name"]

SHOP_MONTH_KEY = [*SHOP_KEY, "yearmonth"]
LISTING_MONTH_KEY = [*LISTING_KEY, "yearmonth"]
CATEGORY_MONTH_KEY = [*CATEGORY_COLS, "yearmonth"]
MONTHLY_ROW_KEY = [*LISTING_MONTH_KEY, *CATEGORY_COLS]

# Province, regency and district.
LOCATION_COLS = ["provinsi", "kabupaten", "kecamatan"]
PROFILE_COLS = ["username", "name", *LOCATION_COLS, "tipe_toko"]
