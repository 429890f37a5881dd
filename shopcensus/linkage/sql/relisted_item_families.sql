WITH RECURSIVE entries AS (
    SELECT DISTINCT
        shop_id, item_id, yearmonth,
        nullif(trim(regexp_replace(
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            ' +', ' ', 'g'
        ), ' '), '') AS title
    FROM utc_catalog
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
), links AS (
    SELECT DISTINCT shop_id, one.item_id AS member, other.item_id AS next_member
    FROM entries AS one
    JOIN entries AS other USING (shop_id, title)
), reached AS (
    SELECT shop_id, item_id, item_id AS member FROM entries
    UNION
    SELECT shop_id, item_id, next_member FROM reached JOIN links USING (shop_id, member)
)
SELECT
    reached.shop_id, reached.item_id,
    min(member) AS family_id,
    count(DISTINCT member) AS family_items,
    count(DISTINCT yearmonth) FILTER (yearmonth IN $months) AS family_months
FROM reached
JOIN entries ON entries.shop_id = reached.shop_id AND entries.item_id = member
GROUP BY reached.shop_id, reached.item_id
