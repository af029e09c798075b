-- uses: option_sets
SELECT *, TIMESTAMP '2025-02-01' AS deleted_at
FROM option_archive ANTI JOIN option_sets USING (id)
WHERE year(report_date) = 2024
