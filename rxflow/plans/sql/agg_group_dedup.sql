-- Distinct (practice name, product) pairs of identified rows.
SELECT DISTINCT practice_name, bnf_description AS product FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified'
