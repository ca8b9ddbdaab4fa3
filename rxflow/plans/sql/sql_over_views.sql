-- Every chapter ranked by row count, ties by chapter ascending with NULL last.
WITH counts AS (
    SELECT bnf_chapter_plus_code AS chapter, count(*) AS n FROM rx_bronze GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, chapter ASC NULLS LAST) AS INTEGER) AS rank, chapter
FROM counts
