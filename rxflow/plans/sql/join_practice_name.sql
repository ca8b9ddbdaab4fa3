-- Practice-code row counts labelled with each dimension name of the code.
SELECT c.practice_code, c.n, d.practice_name
FROM (SELECT practice_code, count(*) AS n FROM rx_bronze GROUP BY 1) c
LEFT JOIN (SELECT DISTINCT practice_code, practice_name FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified') d
  ON c.practice_code = d.practice_code
