-- The first day of the stated month as text and as a date.
SELECT year_month, substr(year_month, 1, 4) || '-' || substr(year_month, 5, 2) || '-01' AS first_day, CASE WHEN regexp_full_match(year_month, '[0-9]{6}') THEN CAST(try_strptime(year_month || '01', '%Y%m%d') AS DATE) END AS stated_month FROM rx_bronze
