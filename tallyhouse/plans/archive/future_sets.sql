SELECT max(id) AS id, * EXCLUDE (id), count(*) AS copies FROM future_archive GROUP BY ALL
