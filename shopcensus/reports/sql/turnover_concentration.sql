WITH earners AS (
    SELECT parent_name, sum(omset) AS x
    FROM clean_item_months
    GROUP BY parent_name, shop_id
    HAVING x > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY parent_name ORDER BY x) AS i,
        count(*) OVER (PARTITION BY parent_name) AS n,
        x / sum(x) OVER (PARTITION BY parent_name) AS share
    FROM earners
)
SELECT
    parent_name,
    count(*) AS shops,
    sum(x) AS revenue,
    sum(share * share) AS hhi,
    sum(share) FILTER (i > n - 10) AS top10_share,
    sum((2 * i - n - 1) * share / n) AS gini
FROM ranked
GROUP BY parent_name
