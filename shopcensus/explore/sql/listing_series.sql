-- The monthly sales that belong to a known listing and month, with their key as one struct.
SELECT *, struct_pack(shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name) AS row_key
FROM monthly_sales
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND yearmonth IS NOT NULL
