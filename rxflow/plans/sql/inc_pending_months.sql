-- Months after the bronze mark up to, not including, the month of the run date 2024-02-15.
WITH mark AS (SELECT max(data_load) AS m FROM rx_bronze), bounds AS (
    SELECT CAST(CASE WHEN m IS NULL THEN DATE '2016-01-01' ELSE date_trunc('month', m) + INTERVAL 1 MONTH END AS DATE) AS lo,
           DATE '2024-02-01' AS hi
    FROM mark
)
SELECT CAST(g.month AS DATE) AS month
FROM bounds, LATERAL (SELECT unnest(generate_series(lo, hi - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month) g
WHERE lo < hi
