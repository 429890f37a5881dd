WITH paths AS (
    SELECT
        provinsi, kabupaten, kecamatan,
        count(*) AS row_count,
        [
            regexp_replace(replace(strip_accents(translate(
                lower(part),
                array_to_string([chr(code::INT + 65248) FOR code IN range(33, 127)], ''),
                array_to_string([chr(code::INT) FOR code IN range(33, 127)], '')
            )), '&', 'and'), '[\s\pZ\pP]', '', 'g')
            FOR part IN [provinsi, kabupaten, kecamatan]
        ] AS tidy
    FROM shop_profiles
    GROUP BY provinsi, kabupaten, kecamatan
), weighed AS (
    SELECT
        *,
        sum(row_count) OVER (PARTITION BY tidy[:1], provinsi) AS uses_1,
        sum(row_count) OVER (PARTITION BY tidy[:2], kabupaten) AS uses_2,
        sum(row_count) OVER (PARTITION BY tidy[:3], kecamatan) AS uses_3
    FROM paths
)
SELECT
    provinsi, kabupaten, kecamatan, row_count,
    first_value(provinsi) OVER (PARTITION BY tidy[:1] ORDER BY uses_1 DESC, provinsi)
        AS standard_provinsi,
    first_value(kabupaten) OVER (PARTITION BY tidy[:2] ORDER BY uses_2 DESC, kabupaten)
        AS standard_kabupaten,
    first_value(kecamatan) OVER (PARTITION BY tidy[:3] ORDER BY uses_3 DESC, kecamatan)
        AS standard_kecamatan
FROM weighed
