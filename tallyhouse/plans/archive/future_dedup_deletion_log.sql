-- uses: future_sets
SELECT *, TIMESTAMP '2025-02-01' AS deleted_at
FROM future_archive ANTI JOIN future_sets USING (id)
WHERE year(report_date) = 2024
