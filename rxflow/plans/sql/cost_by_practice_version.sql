-- Rows and cost of each practice within the validity months of each of its versions.
WITH identified AS (
    SELECT *, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END AS cost
    FROM rx_bronze WHERE practice_code IS NOT NULL AND practice_code <> '-' AND NOT coalesce(lower(trim(regional_office_name)) = 'unidentified', false)
), votes AS (
    SELECT practice_code, data_load AS month, practice_name, regional_office_code, icb_code, pco_code, postcode, count(*) AS n FROM identified GROUP BY ALL
), attrs AS (
    SELECT *, struct_pack(practice_name, regional_office_code, icb_code, pco_code, postcode) AS s FROM votes
    QUALIFY row_number() OVER (PARTITION BY practice_code, month ORDER BY n DESC, practice_name ASC NULLS LAST, regional_office_code ASC NULLS LAST, icb_code ASC NULLS LAST, pco_code ASC NULLS LAST, postcode ASC NULLS LAST) = 1
), starts AS (
    SELECT *, lag(month) OVER (PARTITION BY practice_code ORDER BY month) IS NULL
           OR lag(s) OVER (PARTITION BY practice_code ORDER BY month) IS DISTINCT FROM s AS is_new FROM attrs
), versions AS (
    SELECT practice_code, month AS valid_from, lead(month) OVER (PARTITION BY practice_code ORDER BY month) AS valid_to,
           practice_name, regional_office_code, icb_code, pco_code, postcode
    FROM starts WHERE is_new
)
SELECT v.practice_code, v.valid_from, v.valid_to, v.practice_name, v.regional_office_code, v.icb_code, v.pco_code, v.postcode,
       count(DISTINCT i.data_load) AS n_months, count(*) AS n_rows, CAST(sum(i.cost) AS DOUBLE) AS total_nic,
       CAST(sum(i.cost) AS DOUBLE) / count(DISTINCT i.data_load) AS nic_per_month
FROM versions v JOIN identified i ON i.practice_code = v.practice_code AND i.data_load >= v.valid_from AND (v.valid_to IS NULL OR i.data_load < v.valid_to)
GROUP BY ALL
