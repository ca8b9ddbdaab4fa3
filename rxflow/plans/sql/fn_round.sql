-- Exact cost rounded half away from zero to two places.
SELECT nic, CAST(round(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END, 2) AS DOUBLE) AS nic_rounded FROM rx_bronze
