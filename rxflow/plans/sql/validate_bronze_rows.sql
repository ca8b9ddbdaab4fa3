-- Per loaded month, rows breaking each basic expectation.
WITH per_month AS (
    SELECT data_load AS month, count(*) AS n_rows,
           count(*) FILTER (WHERE lower(trim(unidentified)) = 'true') AS n_unidentified,
           count(*) FILTER (WHERE part <> strftime(data_load, '%Y%m')) AS n_late,
           count(*) FILTER (WHERE quantity IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_extract(trim(quantity), '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE regexp_extract(trim(quantity), '^([+-]?[0-9]*)', 1) END AS INTEGER) END) IS NULL) AS n_bad_quantity,
           count(*) FILTER (WHERE nic IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) IS NULL) AS n_bad_nic,
           count(*) FILTER (WHERE regional_office_code IS NULL) AS n_missing_region
    FROM rx_bronze GROUP BY 1
), distinct_rows AS (
    SELECT data_load AS month, count(*) AS n_distinct FROM (SELECT DISTINCT bnf_code, total_quantity, postcode, year_month, unidentified, practice_name, icb_name, bnf_chapter_plus_code, icb_code, actual_cost, quantity, regional_office_code, items, address_4, address_1, address_2, address_3, bnf_chemical_substance, adqusage, pco_code, regional_office_name, nic, chemical_substance_bnf_descr, practice_code, pco_name, bnf_description, data_load, part FROM rx_bronze) GROUP BY 1
)
SELECT p.month, p.n_rows, p.n_unidentified, p.n_late, p.n_bad_quantity, p.n_bad_nic, p.n_missing_region,
       p.n_rows - d.n_distinct AS n_repeat_copies
FROM per_month p JOIN distinct_rows d ON p.month = d.month
