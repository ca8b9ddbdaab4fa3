-- Rank and percentile standing of practice monthly cost within its care board.
WITH totals AS (
    SELECT data_load AS month, icb_code, practice_code, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS total
    FROM rx_bronze
    WHERE practice_code IS NOT NULL AND practice_code <> '-' AND icb_code IS NOT NULL AND icb_code <> '-'
    GROUP BY 1, 2, 3
)
SELECT month, icb_code, practice_code, CAST(total AS DOUBLE) AS total_nic,
       CAST(rank() OVER w AS INTEGER) AS cost_rank,
       CASE WHEN count(*) OVER (PARTITION BY month, icb_code) = 1 THEN 0.0
            ELSE (rank() OVER w - 1) / (count(*) OVER (PARTITION BY month, icb_code) - 1) END AS pct_rank
FROM totals
WINDOW w AS (PARTITION BY month, icb_code ORDER BY total ASC NULLS FIRST)
