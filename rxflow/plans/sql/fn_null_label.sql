-- Practice names with the two fallback labels for a missing name.
SELECT practice_name, coalesce(practice_name, 'SEM IDENTIFICACAO') AS label_top_product, coalesce(practice_name, 'NAO IDENTIFICADO') AS label_costliest_row FROM rx_bronze
