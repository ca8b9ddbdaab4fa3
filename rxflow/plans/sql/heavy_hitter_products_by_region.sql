-- The ten most prescribed product codes per region code, with their row counts.
WITH counts AS (
    SELECT regional_office_code, bnf_code, count(*) AS est_count FROM rx_bronze GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY regional_office_code ORDER BY est_count DESC, bnf_code ASC NULLS LAST) AS r
    FROM counts
)
SELECT regional_office_code, CAST(r AS INTEGER) AS est_rank, bnf_code, est_count FROM ranked WHERE r <= 10
