-- Usage and costs and their double values.
SELECT adqusage, CASE WHEN regexp_full_match(trim(adqusage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(adqusage) AS DOUBLE) WHEN trim(adqusage) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS adqusage_double, nic, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DOUBLE) WHEN trim(nic) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS nic_double, actual_cost, CASE WHEN regexp_full_match(trim(actual_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(actual_cost) AS DOUBLE) WHEN trim(actual_cost) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS actual_cost_double FROM rx_bronze
