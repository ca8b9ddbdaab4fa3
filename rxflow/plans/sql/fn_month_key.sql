-- The extract month as yyyyMM text.
SELECT data_load, strftime(data_load, '%Y%m') AS month_key FROM rx_bronze
