-- Mean exact cost per month and product.
SELECT data_load AS month, bnf_description AS product, CAST(avg(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS DOUBLE) AS avg_cost FROM rx_bronze GROUP BY 1, 2
