-- Products per region code ranked by rows, ranks 1 to 10.
SELECT regional_office_code, product, n, rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY regional_office_code ORDER BY n DESC, product ASC NULLS LAST) AS INTEGER) AS rank FROM (SELECT regional_office_code, bnf_description AS product, count(*) AS n FROM rx_bronze WHERE regional_office_code NOT LIKE '%-%' GROUP BY 1, 2)) WHERE rank BETWEEN 1 AND 10
