-- Exact cost per month at (region, care board), region and month-total levels.
WITH g AS (
    SELECT data_load AS month, regional_office_code, icb_code, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END AS nic FROM rx_bronze
)
SELECT month, 2 AS level, regional_office_code, icb_code, count(*) AS n_rows, CAST(sum(nic) AS DOUBLE) AS total_nic
FROM g GROUP BY month, regional_office_code, icb_code
UNION ALL
SELECT month, 1, regional_office_code, NULL, count(*), CAST(sum(nic) AS DOUBLE) FROM g GROUP BY month, regional_office_code
UNION ALL
SELECT month, 0, NULL, NULL, count(*), CAST(sum(nic) AS DOUBLE) FROM g GROUP BY month
