-- Bronze rows failing a check, with the first check failed.
SELECT * FROM (
    SELECT bnf_code, total_quantity, postcode, year_month, unidentified, practice_name, icb_name, bnf_chapter_plus_code, icb_code, actual_cost, quantity, regional_office_code, items, address_4, address_1, address_2, address_3, bnf_chemical_substance, adqusage, pco_code, regional_office_name, nic, chemical_substance_bnf_descr, practice_code, pco_name, bnf_description, data_load, part,
           CASE WHEN coalesce(trim(practice_code), '') = '' THEN 'no_practice'
                WHEN coalesce(trim(bnf_code), '') = '' THEN 'no_product'
                WHEN (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL THEN 'bad_quantity'
                WHEN (CASE WHEN regexp_full_match(trim(total_quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(total_quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(total_quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL THEN 'bad_total_quantity'
                WHEN (CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) IS NULL THEN 'bad_nic' END AS reason
    FROM rx_bronze
) WHERE reason IS NOT NULL
