-- Practice codes seen under two or more distinct names.
SELECT practice_code, count(DISTINCT practice_name) AS n_names, list_sort(list(DISTINCT practice_name)) AS names
FROM rx_bronze
WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) AND practice_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT practice_name) >= 2
