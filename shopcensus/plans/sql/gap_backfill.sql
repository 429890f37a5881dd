SELECT
    shop_id, item_id, yearmonth,
    described_by.parent_name, described_by.sub_name, described_by.sub_sub_name, described_by.price
FROM spine_with_donors
