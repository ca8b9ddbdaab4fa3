-- Distinct practices per dimension month and the previous month's count.
SELECT month, n_prescribers, lag(n_prescribers, 1, n_prescribers) OVER (ORDER BY month) AS previous FROM (SELECT data_load AS month, count(DISTINCT practice_code) AS n_prescribers FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified' GROUP BY 1)
