-- Every (region code, name) pair with its first and last month, months and rows.
SELECT regional_office_code AS region_code, regional_office_name AS region_name,
       min(data_load) AS first_month, max(data_load) AS last_month,
       count(DISTINCT data_load) AS n_months, count(*) AS n_rows
FROM rx_bronze
WHERE regional_office_code IS NOT NULL AND regional_office_name IS NOT NULL
GROUP BY 1, 2
