-- Rows per region code and product.
SELECT regional_office_code, bnf_description AS product, count(*) AS n FROM rx_bronze GROUP BY 1, 2
