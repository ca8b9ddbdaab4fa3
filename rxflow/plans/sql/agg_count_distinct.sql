-- Distinct practice codes per dimension month.
SELECT data_load AS month, count(DISTINCT practice_code) AS n_prescribers FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified' GROUP BY 1
