-- Chapters numbered by rows with their counts.
SELECT chapter, n, CAST(row_number() OVER (ORDER BY n DESC, chapter ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT bnf_chapter_plus_code AS chapter, count(*) AS n FROM rx_bronze GROUP BY 1)
