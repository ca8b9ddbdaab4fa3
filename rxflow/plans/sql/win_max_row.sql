-- The costliest row of each practice code with its chapter.
SELECT practice_code, chapter, cost FROM (
    SELECT practice_code, bnf_chapter_plus_code AS chapter, CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DOUBLE) WHEN trim(nic) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS cost,
           row_number() OVER (PARTITION BY practice_code ORDER BY CASE WHEN regexp_full_match(trim(nic), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nic) AS DOUBLE) WHEN trim(nic) = 'NaN' THEN CAST('NaN' AS DOUBLE) END DESC NULLS LAST, bnf_chapter_plus_code ASC NULLS LAST) AS r
    FROM rx_bronze) WHERE r = 1
