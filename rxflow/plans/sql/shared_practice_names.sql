-- Practice names carried by two or more practice codes.
SELECT practice_name, count(DISTINCT practice_code) AS n_codes, list_sort(list(DISTINCT practice_code)) AS practice_codes
FROM rx_bronze
WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) AND practice_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT practice_code) >= 2
