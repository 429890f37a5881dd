-- Each size tier with its inclusive upper bound.
SELECT
    unnest(['mikro', 'kecil', 'menengah', 'besar']) AS tier,
    unnest(list_append($tier_bounds::DOUBLE[], 'infinity'::DOUBLE)) AS bound
