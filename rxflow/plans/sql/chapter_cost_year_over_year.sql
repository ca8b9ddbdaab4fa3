-- Yearly exact cost per chapter and its change against the previous calendar year.
WITH yearly AS (
    SELECT bnf_chapter_plus_code AS chapter, CAST(year(data_load) AS INTEGER) AS year, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS total
    FROM rx_bronze GROUP BY 1, 2
)
SELECT a.chapter, a.year, CAST(a.total AS DOUBLE) AS total_nic, CAST(b.total AS DOUBLE) AS prev_total_nic,
       CAST(a.total - b.total AS DOUBLE) AS yoy_change,
       CASE WHEN b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) END AS yoy_pct
FROM yearly a LEFT JOIN yearly b ON a.chapter IS NOT DISTINCT FROM b.chapter AND b.year = a.year - 1
