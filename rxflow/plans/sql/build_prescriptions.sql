-- Typed prescription facts built from scratch, one per bronze row.
SELECT data_load AS month, bnf_code, bnf_chemical_substance, chemical_substance_bnf_descr, bnf_description,
       bnf_chapter_plus_code, CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS total_quantity, items,
       CASE WHEN regexp_full_match(trim(adqusage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(adqusage) AS DOUBLE) WHEN trim(adqusage) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS adqusage, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DOUBLE) WHEN trim(nic) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS nic, CASE WHEN regexp_full_match(trim(actual_cost), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(actual_cost) AS DOUBLE) WHEN trim(actual_cost) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS actual_cost,
       regional_office_code, practice_code, strftime(data_load, '%Y%m') AS part
FROM rx_bronze
