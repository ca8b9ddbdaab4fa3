-- Each chemical substance's share of its care board's monthly exact cost.
WITH s AS (
    SELECT data_load AS month, icb_code, bnf_chemical_substance, sum(CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DECIMAL(30,10)) END) AS substance
    FROM rx_bronze GROUP BY 1, 2, 3
), b AS (
    SELECT *, sum(substance) OVER (PARTITION BY month, icb_code) AS board FROM s
)
SELECT month, icb_code, bnf_chemical_substance, CAST(substance AS DOUBLE) AS substance_nic,
       CAST(board AS DOUBLE) AS icb_nic,
       CASE WHEN board <> 0 THEN CAST(substance AS DOUBLE) / CAST(board AS DOUBLE) END AS share
FROM b
