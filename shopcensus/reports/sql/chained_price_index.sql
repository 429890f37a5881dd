WITH priced AS (
    SELECT parent_name, shop_id, item_id, yearmonth, avg(price) AS price
    FROM clean_item_months
    WHERE price > 0 AND parent_name IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT parent_name, later.yearmonth, later.price / earlier.price AS ratio
    FROM priced AS later
    JOIN priced AS earlier USING (parent_name, shop_id, item_id)
    WHERE strptime(later.yearmonth, '%Y%m') = strptime(earlier.yearmonth, '%Y%m') + INTERVAL 1 MONTH
), grid AS (
    SELECT parent_name, unnest($months) AS yearmonth FROM (SELECT DISTINCT parent_name FROM priced)
), links AS (
    SELECT
        parent_name, yearmonth,
        count(ratio) AS matched_items,
        coalesce(geomean(ratio), 1) AS price_link
    FROM grid
    LEFT JOIN ratios USING (parent_name, yearmonth)
    GROUP BY parent_name, yearmonth
)
SELECT
    *,
    100 * product(price_link) OVER (PARTITION BY parent_name ORDER BY yearmonth) AS price_index
FROM links
