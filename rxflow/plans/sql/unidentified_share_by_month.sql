-- Share of each month's rows that cannot be attributed to a practice.
SELECT data_load AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE lower(trim(regional_office_name)) = 'unidentified' OR practice_code = '-') AS n_unidentified,
       count(*) FILTER (WHERE lower(trim(regional_office_name)) = 'unidentified' OR practice_code = '-') / count(*) AS share
FROM rx_bronze GROUP BY 1
