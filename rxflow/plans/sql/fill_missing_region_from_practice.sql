-- Rows without a region code, repaired with the region on most rows of the same practice and month.
WITH votes AS (
    SELECT practice_code, data_load, regional_office_code, regional_office_name, count(*) AS n
    FROM rx_bronze
    WHERE practice_code IS NOT NULL AND practice_code <> '-' AND regional_office_code IS NOT NULL
    GROUP BY 1, 2, 3, 4
), donors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY practice_code, data_load
                                     ORDER BY n DESC, regional_office_code ASC NULLS LAST, regional_office_name ASC NULLS LAST) AS r
        FROM votes) WHERE r = 1
)
SELECT t.bnf_code, t.total_quantity, t.postcode, t.year_month, t.unidentified, t.practice_name, t.icb_name, t.bnf_chapter_plus_code, t.icb_code, t.actual_cost, t.quantity, d.regional_office_code, t.items, t.address_4, t.address_1, t.address_2, t.address_3, t.bnf_chemical_substance, t.adqusage, t.pco_code, d.regional_office_name, t.nic, t.chemical_substance_bnf_descr, t.practice_code, t.pco_name, t.bnf_description, t.data_load, t.part, d.practice_code IS NOT NULL AS filled
FROM rx_bronze t
LEFT JOIN donors d ON d.practice_code = t.practice_code AND d.data_load = t.data_load
WHERE t.regional_office_code IS NULL AND t.practice_code IS NOT NULL AND t.practice_code <> '-'
