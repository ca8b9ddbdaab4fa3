-- Rows stated for another month than the extract that delivered them.
SELECT data_load, year_month,
       CASE WHEN regexp_full_match(year_month, '[0-9]{6}')
            THEN CAST(year(data_load) * 12 + month(data_load)
                      - (CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 5, 2) AS INTEGER)) AS INTEGER)
       END AS lateness_months,
       count(*) AS n_rows
FROM rx_bronze
WHERE year_month <> strftime(data_load, '%Y%m')
GROUP BY 1, 2
