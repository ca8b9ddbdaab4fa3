-- Region-code row counts labelled with each dimension name of the code.
SELECT c.regional_office_code, c.n, d.regional_office_name
FROM (SELECT regional_office_code, count(*) AS n FROM rx_bronze GROUP BY 1) c
LEFT JOIN (SELECT DISTINCT regional_office_code, regional_office_name FROM rx_bronze WHERE lower(regional_office_name) <> 'unidentified') d
  ON c.regional_office_code = d.regional_office_code
