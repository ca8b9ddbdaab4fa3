-- Monthly exact cost per product and the change from its previous month present.
WITH totals AS (
    SELECT data_load AS month, bnf_description AS product, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS total
    FROM rx_bronze GROUP BY 1, 2
), lagged AS (
    SELECT *, lag(month) OVER (PARTITION BY product ORDER BY month) AS prev_month,
              lag(total) OVER (PARTITION BY product ORDER BY month) AS prev_total
    FROM totals
)
SELECT month, product, CAST(total AS DOUBLE) AS total_nic, prev_month, CAST(prev_total AS DOUBLE) AS prev_total_nic,
       CAST(total - prev_total AS DOUBLE) AS change,
       CASE WHEN prev_total <> 0 THEN CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) END AS pct_change
FROM lagged
