-- uses: mart_lines
-- uses: filing_error_log
-- uses: filing_quarantine
-- uses: filing_audit_entries
-- uses: filing_new_products
SELECT unnest(['filings', 'outbox']) AS table_name, count(*) AS row_count FROM filing_names
UNION ALL SELECT unnest(['stage', 'mart']), count(*) FROM mart_lines
UNION ALL SELECT 'error_log', count(*) FROM filing_error_log
UNION ALL SELECT 'quarantine', count(*) FROM filing_quarantine
UNION ALL SELECT 'file_audit', count(*) FROM filing_audit_entries
UNION ALL SELECT 'products', count(*) FROM filing_new_products
