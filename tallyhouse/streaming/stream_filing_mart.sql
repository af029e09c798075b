-- uses: filing_mart_load
SELECT file_id, line_no, asset_class, filer, file_date, uti, valuamt, rptdt, record_key
FROM filing_mart_load
