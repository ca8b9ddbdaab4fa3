-- Actual cost over net ingredient cost per month and care board.
WITH parsed AS (
    SELECT data_load AS month, icb_code, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END AS nic, CASE WHEN regexp_full_match(trim(actual_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(actual_cost) AS DECIMAL(30,10)) END AS actual FROM rx_bronze
), totals AS (
    SELECT month, icb_code, count(*) AS n_rows, sum(nic) AS total_nic, sum(actual) AS total_actual
    FROM parsed WHERE nic IS NOT NULL AND actual IS NOT NULL GROUP BY 1, 2
)
SELECT month, icb_code, n_rows, CAST(total_nic AS DOUBLE) AS total_nic, CAST(total_actual AS DOUBLE) AS total_actual_cost,
       CASE WHEN total_nic <> 0 THEN CAST(total_actual AS DOUBLE) / CAST(total_nic AS DOUBLE) END AS ratio
FROM totals
