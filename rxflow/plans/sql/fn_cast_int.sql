-- Quantities and their integer parts.
SELECT quantity, CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS quantity_int, total_quantity, CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS total_quantity_int FROM rx_bronze
