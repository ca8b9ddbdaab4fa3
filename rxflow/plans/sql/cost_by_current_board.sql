-- Monthly cost by care board: for each practice's present board, and as reported.
WITH votes AS (
    SELECT practice_code, data_load AS month, practice_name, regional_office_code, icb_code, pco_code, postcode, count(*) AS n
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false) GROUP BY ALL
), attrs AS (
    SELECT practice_code, month, practice_name, regional_office_code, icb_code, pco_code, postcode FROM (
        SELECT *, row_number() OVER (PARTITION BY practice_code, month ORDER BY n DESC, practice_name ASC NULLS LAST, regional_office_code ASC NULLS LAST, icb_code ASC NULLS LAST, pco_code ASC NULLS LAST, postcode ASC NULLS LAST) AS r
        FROM votes) WHERE r = 1
), register AS (
    SELECT practice_code, icb_code AS now FROM attrs QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY month DESC) = 1
), spent AS (
    SELECT data_load AS month, b.practice_code, b.icb_code AS own,
           CASE WHEN r.practice_code IS NULL THEN b.icb_code ELSE r.now END AS now,
           CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(28, 10)) END AS nic
    FROM rx_bronze b LEFT JOIN register r ON b.practice_code = r.practice_code
), both_boards AS (
    SELECT month, now AS icb_code, nullif(practice_code, '-') AS practice, nic AS restated, NULL AS reported FROM spent
    UNION ALL
    SELECT month, own, NULL, NULL, nic FROM spent
)
SELECT month, icb_code, count(DISTINCT practice) AS n_practices, sum(restated)::DOUBLE AS restated_nic, sum(reported)::DOUBLE AS reported_nic
FROM both_boards GROUP BY month, icb_code
