-- One row per product code with the prevailing value of each attribute.
WITH c AS (
    SELECT bnf_code, count(DISTINCT bnf_description) AS n_descriptions, min(data_load) AS first_month,
           max(data_load) AS last_month, count(*) AS n_rows
    FROM rx_bronze WHERE bnf_code IS NOT NULL GROUP BY 1
)
SELECT bnf_code, (SELECT bnf_description FROM rx_bronze v WHERE v.bnf_code = c.bnf_code GROUP BY bnf_description
              ORDER BY count(*) DESC, bnf_description ASC NULLS LAST LIMIT 1) AS bnf_description,
       (SELECT bnf_chemical_substance FROM rx_bronze v WHERE v.bnf_code = c.bnf_code GROUP BY bnf_chemical_substance
              ORDER BY count(*) DESC, bnf_chemical_substance ASC NULLS LAST LIMIT 1) AS bnf_chemical_substance,
       (SELECT chemical_substance_bnf_descr FROM rx_bronze v WHERE v.bnf_code = c.bnf_code GROUP BY chemical_substance_bnf_descr
              ORDER BY count(*) DESC, chemical_substance_bnf_descr ASC NULLS LAST LIMIT 1) AS chemical_substance_bnf_descr,
       (SELECT bnf_chapter_plus_code FROM rx_bronze v WHERE v.bnf_code = c.bnf_code GROUP BY bnf_chapter_plus_code
              ORDER BY count(*) DESC, bnf_chapter_plus_code ASC NULLS LAST LIMIT 1) AS bnf_chapter_plus_code,
       n_descriptions, first_month, last_month, n_rows
FROM c
