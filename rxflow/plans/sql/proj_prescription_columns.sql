-- Product, measure and key columns of every bronze row with its month.
SELECT data_load AS month, bnf_code, bnf_chemical_substance, chemical_substance_bnf_descr, bnf_description, bnf_chapter_plus_code, quantity, total_quantity, items, adqusage, nic, actual_cost, regional_office_code, practice_code FROM rx_bronze
