-- Exact nearest-rank percentiles of row cost per chapter and year.
WITH v AS (
    SELECT bnf_chapter_plus_code AS chapter, CAST(year(data_load) AS INTEGER) AS year, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END AS nic
    FROM rx_bronze
), r AS (
    SELECT *, row_number() OVER (PARTITION BY chapter, year ORDER BY nic) AS pos,
              count(*) OVER (PARTITION BY chapter, year) AS n
    FROM v WHERE nic IS NOT NULL
)
SELECT chapter, year, max(n) AS n_values,
       CAST(max(CASE WHEN pos = (n * 50 + 99) // 100 THEN nic END) AS DOUBLE) AS p50,
       CAST(max(CASE WHEN pos = (n * 90 + 99) // 100 THEN nic END) AS DOUBLE) AS p90,
       CAST(max(CASE WHEN pos = (n * 99 + 99) // 100 THEN nic END) AS DOUBLE) AS p99
FROM r GROUP BY 1, 2
