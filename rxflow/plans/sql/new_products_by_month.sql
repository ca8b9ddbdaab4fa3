-- Product codes first seen each month and their rows in that month.
WITH firsts AS (
    SELECT bnf_code, min(data_load) AS month FROM rx_bronze WHERE bnf_code IS NOT NULL GROUP BY 1
)
SELECT f.month, count(DISTINCT f.bnf_code) AS n_new_products, count(*) AS n_rows
FROM firsts f JOIN rx_bronze b ON b.bnf_code = f.bnf_code AND b.data_load = f.month
GROUP BY 1
