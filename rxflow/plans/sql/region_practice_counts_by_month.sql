-- Distinct identified practices and rows per month and region code.
SELECT data_load AS month, regional_office_code, count(DISTINCT practice_code) AS n_practices, count(*) AS n_rows
FROM rx_bronze
WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false)
GROUP BY 1, 2
