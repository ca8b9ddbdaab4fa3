-- Practice codes attached to two or more region codes, with the first month that brought a new one.
WITH firsts AS (
    SELECT practice_code, regional_office_code, min(data_load) AS first_month
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) AND regional_office_code IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT *, min(first_month) OVER (PARTITION BY practice_code) AS start FROM firsts
)
SELECT practice_code, count(*) AS n_regions, list_sort(list(regional_office_code)) AS region_codes,
       min(CASE WHEN first_month > start THEN first_month END) AS first_change
FROM s GROUP BY 1 HAVING count(*) >= 2
