SELECT DISTINCT parent_name, sub_name, sub_sub_name FROM listing_snapshots
