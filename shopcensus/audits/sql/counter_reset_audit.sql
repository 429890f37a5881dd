SELECT
    * EXCLUDE (next_counter),
    CASE
        WHEN next_counter IS NULL THEN 'open'
        WHEN next_counter >= previous_counter THEN 'glitch'
        ELSE 'reset'
    END AS kind
FROM counter_readings
WHERE counter < previous_counter
