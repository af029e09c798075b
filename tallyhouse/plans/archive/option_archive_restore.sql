-- uses: option_archive_dedup
SELECT *, id NOT IN (SELECT id FROM option_archive_dedup) AS restored FROM option_archive
WHERE report_date BETWEEN '2024-03-15' AND '2024-09-10'
   OR id IN (SELECT id FROM option_archive_dedup)
