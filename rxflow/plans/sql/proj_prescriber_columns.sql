-- The organisation and address columns of every bronze row with its month.
SELECT data_load AS month, regional_office_code, regional_office_name, icb_code, icb_name, pco_code, pco_name, practice_name, practice_code, address_1, address_2, address_3, address_4, postcode FROM rx_bronze
