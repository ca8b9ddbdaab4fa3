-- Practices present per dimension month, added since and removed since the previous month present.
WITH present AS (
    SELECT DISTINCT data_load AS month, practice_code FROM rx_bronze
    WHERE lower(regional_office_name) <> 'unidentified'
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS prev FROM (SELECT DISTINCT month FROM present)
)
SELECT m.month,
       (SELECT count(p.practice_code) FROM present p WHERE p.month = m.month) AS n_prescribers,
       (SELECT count(*) FROM present p WHERE p.month = m.month AND p.practice_code IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM present q WHERE q.month = m.prev AND q.practice_code = p.practice_code)) AS n_added,
       (SELECT count(*) FROM present q WHERE q.month = m.prev AND q.practice_code IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM present p WHERE p.month = m.month AND p.practice_code = q.practice_code)) AS n_removed
FROM months m
