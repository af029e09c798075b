SELECT max(id) AS id, * EXCLUDE (id), count(*) AS copies FROM option_archive GROUP BY ALL
