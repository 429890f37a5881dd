WITH dated AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY item_id
            ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, parent_name NULLS FIRST,
                sub_name NULLS FIRST, sub_sub_name NULLS FIRST
        ) AS place,
        day(scraper_timestamp) AS d,
        day(last_day(scraper_timestamp)) AS this_length,
        day(date_trunc('month', scraper_timestamp) - INTERVAL 1 DAY) AS earlier_length
    FROM monthly_rollup
), backward AS (
    SELECT
        *,
        CASE place WHEN 1 THEN sold30_adj ELSE sold_adj - lag(sold_adj) OVER series END
            AS preprepre_m_sold,
        preprepre_m_sold * (preprepre_m_sold > 0)::INT AS m_sold,
        lag(d) OVER series AS pre_lag_tmp,
        d - 1 AS day_1st,
        this_length - d + 2 AS day_2nd,
        coalesce(d + earlier_length - pre_lag_tmp, d + $short_counter_days) AS days_m_sold
    FROM dated
    WINDOW series AS (PARTITION BY item_id ORDER BY place)
), forward AS (
    SELECT
        *,
        CASE WHEN lead(d) OVER series > 0 THEN lead(m_sold) OVER series ELSE m_sold END
            AS next_m_sold,
        coalesce(this_length - d + 1 + lead(d) OVER series, days_m_sold) AS nextd_m_sold
    FROM backward
    WINDOW series AS (PARTITION BY item_id ORDER BY place)
)
SELECT
    * EXCLUDE (place, d, this_length, earlier_length),
    round(
        day_1st::DOUBLE * m_sold / nullif(days_m_sold, 0)
        + day_2nd * (next_m_sold / nullif(nextd_m_sold, 0))
    ) + 0.0 AS m_sold_adj,
    m_sold_adj * price AS omset
FROM forward
