-- uses: option_sets
SELECT * FROM option_archive
WHERE year(report_date) IS DISTINCT FROM 2024 OR id IN (SELECT id FROM option_sets)
