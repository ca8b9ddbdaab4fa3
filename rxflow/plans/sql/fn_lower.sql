-- Region names lower-cased.
SELECT regional_office_name, lower(regional_office_name) AS lowered FROM rx_bronze
