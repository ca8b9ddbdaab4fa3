-- Each practice's five most similar other practices by cosine of row counts per chapter.
WITH c AS (
    SELECT practice_code, coalesce(bnf_chapter_plus_code, chr(0)) AS ch, CAST(count(*) AS DOUBLE) AS n
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-'
    GROUP BY 1, 2
), norms AS (
    SELECT practice_code, sqrt(sum(n * n)) AS nn FROM c GROUP BY 1
), dots AS (
    SELECT x.practice_code AS a, y.practice_code AS b, sum(x.n * y.n) AS d
    FROM c x JOIN c y ON x.ch = y.ch AND x.practice_code <> y.practice_code
    GROUP BY 1, 2
), sims AS (
    SELECT na.practice_code AS a, nb.practice_code AS b,
           round(coalesce(d.d, 0) / (na.nn * nb.nn), 12) AS s
    FROM norms na JOIN norms nb ON na.practice_code <> nb.practice_code
    LEFT JOIN dots d ON d.a = na.practice_code AND d.b = nb.practice_code
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY a ORDER BY s DESC, b) AS r FROM sims
)
SELECT a AS practice_code, CAST(r AS INTEGER) AS rank, b AS neighbour_code, s AS similarity FROM ranked WHERE r <= 5
