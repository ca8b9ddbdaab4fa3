-- Distinct practices per dimension month, the previous count and the difference.
SELECT month, n_prescribers, lag(n_prescribers, 1, n_prescribers) OVER (ORDER BY month) AS previous,
       n_prescribers - lag(n_prescribers, 1, n_prescribers) OVER (ORDER BY month) AS difference FROM (SELECT data_load AS month, count(DISTINCT practice_code) AS n_prescribers FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified' GROUP BY 1)
