-- The prescriber dimension built from scratch: distinct identified organisation and address rows per month.
SELECT DISTINCT data_load AS month, regional_office_code, regional_office_name, icb_code, icb_name, pco_code, pco_name,
       practice_name, practice_code, address_1, address_2, address_3, address_4, postcode,
       strftime(data_load, '%Y%m') AS part
FROM rx_bronze
WHERE lower(regional_office_name) <> 'unidentified'
