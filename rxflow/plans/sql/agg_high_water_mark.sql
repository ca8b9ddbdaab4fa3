-- Largest loaded month of bronze and largest partition key.
SELECT max(data_load) AS high_water_mark, max(part) AS max_part FROM rx_bronze
