-- Start of the extract month and the month after.
SELECT data_load, CAST(date_trunc('month', data_load) AS DATE) AS month_start, CAST(date_trunc('month', data_load) + INTERVAL 1 MONTH AS DATE) AS next_month FROM rx_bronze
