WITH RECURSIVE rare_uses AS (
    SELECT shop_id, name
    FROM listing_catalog
    WHERE shop_id IS NOT NULL AND replace(name, ' ', '') <> ''
    GROUP BY shop_id, name
    QUALIFY count(*) OVER (PARTITION BY name) <= 5
), links AS (
    SELECT DISTINCT one.shop_id AS member, other.shop_id AS next_member
    FROM rare_uses AS one
    JOIN rare_uses AS other ON one.name = other.name AND one.shop_id <> other.shop_id
), reached AS (
    SELECT DISTINCT shop_id, shop_id AS member FROM listing_catalog WHERE shop_id IS NOT NULL
    UNION
    SELECT shop_id, next_member FROM reached JOIN links USING (member)
)
SELECT
    shop_id,
    min(member) AS group_id,
    count(*) AS group_shops,
    (SELECT count(*) FROM links WHERE links.member = shop_id) AS linked_shops
FROM reached
GROUP BY shop_id
