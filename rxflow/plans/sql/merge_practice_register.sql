-- The register after upserting every month's prevailing practice attributes in month order.
WITH votes AS (
    SELECT practice_code, data_load AS month, practice_name, regional_office_code, icb_code, pco_code, postcode, count(*) AS n
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) GROUP BY ALL
), attrs AS (
    SELECT practice_code, month, practice_name, regional_office_code, icb_code, pco_code, postcode FROM (
        SELECT *, row_number() OVER (PARTITION BY practice_code, month ORDER BY n DESC, practice_name ASC NULLS LAST, regional_office_code ASC NULLS LAST, icb_code ASC NULLS LAST, pco_code ASC NULLS LAST, postcode ASC NULLS LAST) AS r
        FROM votes) WHERE r = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY practice_code ORDER BY month DESC) AS r,
              min(month) OVER (PARTITION BY practice_code) AS first_seen,
              max(month) OVER (PARTITION BY practice_code) AS last_seen
    FROM attrs
)
SELECT practice_code, practice_name, regional_office_code, icb_code, pco_code, postcode, first_seen, last_seen FROM ranked WHERE r = 1
