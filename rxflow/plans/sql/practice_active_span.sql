-- First and last active month per practice code, months active and runs of inactive months between.
WITH months AS (
    SELECT DISTINCT practice_code, data_load AS month FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false)
), gaps AS (
    SELECT *, CASE WHEN (year(month) * 12 + month(month))
                      - lag(year(month) * 12 + month(month)) OVER (PARTITION BY practice_code ORDER BY month) > 1
                   THEN 1 ELSE 0 END AS gap
    FROM months
)
SELECT practice_code, min(month) AS first_month, max(month) AS last_month, count(*) AS n_months,
       CAST(sum(gap) AS BIGINT) AS n_gaps
FROM gaps GROUP BY 1
