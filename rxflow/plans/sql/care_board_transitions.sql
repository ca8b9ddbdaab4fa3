-- Practices per (month, from board, to board) that changed board since their previous month present.
WITH votes AS (
    SELECT practice_code, data_load AS month, icb_code, count(*) AS n
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) GROUP BY 1, 2, 3
), boards AS (
    SELECT practice_code, month, icb_code FROM (
        SELECT *, row_number() OVER (PARTITION BY practice_code, month ORDER BY n DESC, icb_code ASC NULLS LAST) AS r
        FROM votes) WHERE r = 1
), moves AS (
    SELECT month, lag(icb_code) OVER (PARTITION BY practice_code ORDER BY month) AS from_icb, icb_code AS to_icb,
           row_number() OVER (PARTITION BY practice_code ORDER BY month) AS k
    FROM boards
)
SELECT month, from_icb, to_icb, count(*) AS n_practices
FROM moves WHERE k > 1 AND from_icb IS DISTINCT FROM to_icb
GROUP BY 1, 2, 3
