-- Each practice's exact cost over its month and the two calendar months before.
WITH monthly AS (
    SELECT practice_code, data_load AS month, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS total
    FROM rx_bronze GROUP BY 1, 2
)
SELECT a.practice_code, a.month, CAST(a.total AS DOUBLE) AS month_nic,
       CAST(sum(b.total) AS DOUBLE) AS rolling_nic, CAST(count(*) AS INTEGER) AS months_in_window
FROM monthly a
JOIN monthly b ON a.practice_code IS NOT DISTINCT FROM b.practice_code
 AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.practice_code, a.month, a.total
