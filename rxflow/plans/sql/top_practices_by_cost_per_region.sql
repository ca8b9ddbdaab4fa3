-- Ten practices with the highest exact total cost per region code.
WITH totals AS (
    SELECT regional_office_code, practice_code, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS total
    FROM rx_bronze
    WHERE regional_office_code IS NOT NULL AND regional_office_code <> '-'
      AND practice_code IS NOT NULL AND practice_code <> '-'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY regional_office_code
                                 ORDER BY total DESC NULLS LAST, practice_code) AS rnk
    FROM totals
)
SELECT regional_office_code, CAST(rnk AS INTEGER) AS rank, practice_code, CAST(total AS DOUBLE) AS total_nic
FROM ranked WHERE rnk <= 10
