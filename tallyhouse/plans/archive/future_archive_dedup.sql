-- uses: future_sets
SELECT * FROM future_archive
WHERE year(report_date) IS DISTINCT FROM 2024 OR id IN (SELECT id FROM future_sets)
