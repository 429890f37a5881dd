WITH paths AS (
    SELECT
        parent_name, sub_name, sub_sub_name,
        count(*) AS row_count,
        [
            regexp_replace(replace(strip_accents(translate(
                lower(part),
                array_to_string([chr(code::INT + 65248) FOR code IN range(33, 127)], ''),
                array_to_string([chr(code::INT) FOR code IN range(33, 127)], '')
            )), '&', 'and'), '[\s\pZ\pP]', '', 'g')
            FOR part IN [parent_name, sub_name, sub_sub_name]
        ] AS tidy
    FROM (
        SELECT parent_name, sub_name, sub_sub_name FROM listing_snapshots
        UNION ALL
        SELECT parent_name, sub_name, sub_sub_name FROM listing_catalog
        UNION ALL
        SELECT parent_name, sub_name, sub_sub_name FROM catalog_delivery
    )
    GROUP BY parent_name, sub_name, sub_sub_name
), weighed AS (
    SELECT
        *,
        sum(row_count) OVER (PARTITION BY tidy[:1], parent_name) AS uses_1,
        sum(row_count) OVER (PARTITION BY tidy[:2], sub_name) AS uses_2,
        sum(row_count) OVER (PARTITION BY tidy[:3], sub_sub_name) AS uses_3
    FROM paths
)
SELECT
    parent_name, sub_name, sub_sub_name, row_count,
    first_value(parent_name) OVER (PARTITION BY tidy[:1] ORDER BY uses_1 DESC, parent_name)
        AS standard_parent_name,
    first_value(sub_name) OVER (PARTITION BY tidy[:2] ORDER BY uses_2 DESC, sub_name)
        AS standard_sub_name,
    first_value(sub_sub_name) OVER (PARTITION BY tidy[:3] ORDER BY uses_3 DESC, sub_sub_name)
        AS standard_sub_sub_name
FROM weighed
