-- Versions of each practice's prevailing attributes over consecutive present months.
WITH votes AS (
    SELECT practice_code, data_load AS month, practice_name, regional_office_code, icb_code, pco_code, postcode, count(*) AS n
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) GROUP BY ALL
), attrs AS (
    SELECT practice_code, month, practice_name, regional_office_code, icb_code, pco_code, postcode FROM (
        SELECT *, row_number() OVER (PARTITION BY practice_code, month ORDER BY n DESC, practice_name ASC NULLS LAST, regional_office_code ASC NULLS LAST, icb_code ASC NULLS LAST, pco_code ASC NULLS LAST, postcode ASC NULLS LAST) AS r
        FROM votes) WHERE r = 1
), flagged AS (
    SELECT *, CASE WHEN lag(struct_pack(practice_name, regional_office_code, icb_code, pco_code, postcode))
                        OVER (PARTITION BY practice_code ORDER BY month)
                        IS NOT DISTINCT FROM struct_pack(practice_name, regional_office_code, icb_code, pco_code, postcode)
                   THEN 0 ELSE 1 END AS is_new
    FROM attrs
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY practice_code ORDER BY month ROWS UNBOUNDED PRECEDING) AS version
    FROM flagged
), versions AS (
    SELECT practice_code, version, practice_name, regional_office_code, icb_code, pco_code, postcode, min(month) AS valid_from FROM numbered GROUP BY ALL
)
SELECT practice_code, practice_name, regional_office_code, icb_code, pco_code, postcode, valid_from,
       lead(valid_from) OVER (PARTITION BY practice_code ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY practice_code ORDER BY valid_from) IS NULL AS is_current
FROM versions
