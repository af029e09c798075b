-- uses: customer_lines_by_version
SELECT file_id, line_no, version::int AS run_no,
       [NULL, 'steward_a', 'steward_b'][version] AS changed_by,
       customer_id, customer_name, birth_date, country_code, credit_limit
FROM customer_lines_by_version WHERE version > 0 AND outcome = 'loaded'
QUALIFY version = min(version) OVER (PARTITION BY file_id, line_no)
