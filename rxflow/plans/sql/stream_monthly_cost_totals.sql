-- Final running totals: rows and exact cost per month and region code.
SELECT data_load AS month, regional_office_code, count(*) AS n_rows, CAST(sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS DOUBLE) AS total_nic
FROM rx_bronze GROUP BY 1, 2
