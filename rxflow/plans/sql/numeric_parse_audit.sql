-- Missing, blank, unparseable, fractional and negative values per numeric text field.
SELECT 'quantity' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS n_null,
       count(*) FILTER (WHERE quantity IS NOT NULL AND trim(quantity) = '') AS n_blank,
       count(*) FILTER (WHERE quantity IS NOT NULL AND trim(quantity) <> '' AND (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL) AS n_unparseable,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NOT NULL AND regexp_matches(trim(quantity), '[.][0-9]*[1-9]')) AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) < 0) AS n_negative
FROM rx_bronze
UNION ALL
SELECT 'total_quantity' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE total_quantity IS NULL) AS n_null,
       count(*) FILTER (WHERE total_quantity IS NOT NULL AND trim(total_quantity) = '') AS n_blank,
       count(*) FILTER (WHERE total_quantity IS NOT NULL AND trim(total_quantity) <> '' AND (CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL) AS n_unparseable,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NOT NULL AND regexp_matches(trim(total_quantity), '[.][0-9]*[1-9]')) AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) < 0) AS n_negative
FROM rx_bronze
UNION ALL
SELECT 'items' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE items IS NULL) AS n_null,
       count(*) FILTER (WHERE items IS NOT NULL AND trim(items) = '') AS n_blank,
       count(*) FILTER (WHERE items IS NOT NULL AND trim(items) <> '' AND (CASE WHEN regexp_full_match(trim(items), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(items), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(items), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL) AS n_unparseable,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(items), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(items), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(items), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NOT NULL AND regexp_matches(trim(items), '[.][0-9]*[1-9]')) AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(items), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(items), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(items), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) < 0) AS n_negative
FROM rx_bronze
UNION ALL
SELECT 'adqusage' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE adqusage IS NULL) AS n_null,
       count(*) FILTER (WHERE adqusage IS NOT NULL AND trim(adqusage) = '') AS n_blank,
       count(*) FILTER (WHERE adqusage IS NOT NULL AND trim(adqusage) <> '' AND (CASE WHEN regexp_full_match(trim(adqusage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(adqusage) AS DECIMAL(30,10)) END) IS NULL) AS n_unparseable,
       CAST(0 AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(adqusage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(adqusage) AS DECIMAL(30,10)) END) < 0) AS n_negative
FROM rx_bronze
UNION ALL
SELECT 'nic' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE nic IS NULL) AS n_null,
       count(*) FILTER (WHERE nic IS NOT NULL AND trim(nic) = '') AS n_blank,
       count(*) FILTER (WHERE nic IS NOT NULL AND trim(nic) <> '' AND (CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) IS NULL) AS n_unparseable,
       CAST(0 AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) < 0) AS n_negative
FROM rx_bronze
UNION ALL
SELECT 'actual_cost' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE actual_cost IS NULL) AS n_null,
       count(*) FILTER (WHERE actual_cost IS NOT NULL AND trim(actual_cost) = '') AS n_blank,
       count(*) FILTER (WHERE actual_cost IS NOT NULL AND trim(actual_cost) <> '' AND (CASE WHEN regexp_full_match(trim(actual_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(actual_cost) AS DECIMAL(30,10)) END) IS NULL) AS n_unparseable,
       CAST(0 AS BIGINT) AS n_fractional,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(actual_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(actual_cost) AS DECIMAL(30,10)) END) < 0) AS n_negative
FROM rx_bronze
