-- Share of each region code's rows per chapter.
WITH counts AS (
    SELECT regional_office_code, bnf_chapter_plus_code AS chapter, count(*) AS n_rows
    FROM rx_bronze GROUP BY 1, 2
)
SELECT regional_office_code, chapter, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY regional_office_code) AS share
FROM counts
