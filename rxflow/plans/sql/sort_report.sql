-- Most frequent product per practice code, labelled with every dimension name of the code.
WITH counts AS (
    SELECT practice_code, bnf_description AS product, count(*) AS n
    FROM rx_bronze
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY practice_code ORDER BY n DESC, product ASC NULLS LAST) AS rnk
    FROM counts
), names AS (
    SELECT DISTINCT practice_code, practice_name
    FROM rx_bronze
    WHERE lower(regional_office_name) <> 'unidentified'
)
SELECT DISTINCT coalesce(n.practice_name, 'SEM IDENTIFICACAO') AS prescriber, r.product,
       r.n AS n_prescriptions
FROM ranked r
LEFT JOIN names n ON r.practice_code = n.practice_code
WHERE r.rnk = 1
