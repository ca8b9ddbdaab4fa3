-- First and last month and rows per practice code.
SELECT practice_code, min(data_load) AS first_month, max(data_load) AS last_month, count(*) AS n_rows
FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' GROUP BY 1
