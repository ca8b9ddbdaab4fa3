-- The first 30 rows of the top products report in display order.
SELECT * FROM (
WITH counts AS (
    SELECT regional_office_code, bnf_description AS product, count(*) AS n
    FROM rx_bronze
    WHERE regional_office_code NOT LIKE '%-%'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY regional_office_code ORDER BY n DESC, product ASC NULLS LAST) AS rnk
    FROM counts
), names AS (
    SELECT DISTINCT regional_office_code, regional_office_name
    FROM rx_bronze
    WHERE lower(regional_office_name) <> 'unidentified'
)
SELECT DISTINCT CAST(r.rnk AS INTEGER) AS rank, r.product, n.regional_office_name AS region
FROM ranked r
LEFT JOIN names n ON r.regional_office_code = n.regional_office_code
WHERE r.rnk <= 10
) ORDER BY region ASC NULLS FIRST, rank, product ASC NULLS LAST LIMIT 30
