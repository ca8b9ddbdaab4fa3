-- Seasonal index of each chapter's cost by calendar month.
WITH monthly AS (
    SELECT bnf_chapter_plus_code AS chapter, data_load AS month, CAST(sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS DOUBLE) AS total
    FROM rx_bronze GROUP BY 1, 2
), ratios AS (
    SELECT chapter, CAST(month(month) AS INTEGER) AS month_of_year,
           CASE WHEN avg(total) OVER (PARTITION BY chapter, year(month)) <> 0
                THEN total / avg(total) OVER (PARTITION BY chapter, year(month)) END AS ratio
    FROM monthly
)
SELECT chapter, month_of_year, avg(ratio) AS seasonal_index, count(ratio) AS n_years
FROM ratios GROUP BY 1, 2
