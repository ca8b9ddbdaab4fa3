-- The hundred product pairs found together in most practice-month baskets.
WITH b AS (
    SELECT DISTINCT practice_code, data_load, bnf_code FROM rx_bronze
    WHERE practice_code IS NOT NULL AND practice_code <> '-' AND bnf_code IS NOT NULL
), p AS (
    SELECT x.bnf_code AS a, y.bnf_code AS b, count(*) AS n
    FROM b x JOIN b y ON x.practice_code = y.practice_code AND x.data_load = y.data_load AND x.bnf_code < y.bnf_code
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY n DESC, a, b) AS r FROM p
)
SELECT CAST(r AS INTEGER) AS rank, a AS product_a, b AS product_b, n AS n_baskets FROM ranked WHERE r <= 100
