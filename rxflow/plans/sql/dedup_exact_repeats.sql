-- One row per distinct bronze row with its number of copies.
SELECT bnf_code, total_quantity, postcode, year_month, unidentified, practice_name, icb_name, bnf_chapter_plus_code, icb_code, actual_cost, quantity, regional_office_code, items, address_4, address_1, address_2, address_3, bnf_chemical_substance, adqusage, pco_code, regional_office_name, nic, chemical_substance_bnf_descr, practice_code, pco_name, bnf_description, data_load, part, count(*) AS copies FROM rx_bronze GROUP BY ALL
