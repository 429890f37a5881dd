WITH counted AS (
    SELECT shop_id, count(*) AS tested, count(*) FILTER (is_parameter_1_2_not_app < 0) AS passed
    FROM item_activity_flags
    GROUP BY shop_id
)
SELECT
    shop_id,
    tested - 2 * passed AS s_p_1_pre,
    tested AS c_item,
    -nullif(passed, 0) AS sum_p_1,
    passed = 0 AS is_p1_p2_not_inc
FROM counted
