-- uses: mapping_source_check
-- One row per data line of a loadable file and target.
WITH slots AS (
    SELECT *, unnest(['customer_id', 'customer_name', 'birth_date', 'country_code', 'credit_limit'])
                  AS target_column
    FROM customer_lines JOIN mapping_source_check USING (file_id) WHERE can_load AND NOT is_header
), ruled AS (
    SELECT *, nullif(texts[list_position(names, coalesce(source_column, chr(0)))], '') AS raw_value,
           nullif(CASE rule[:4] WHEN 'UPPE' THEN upper(raw_value)
                                WHEN 'TRIM' THEN trim(raw_value, ' ')
                                ELSE raw_value END, '') AS text
    FROM slots LEFT JOIN customer_mappings USING (target_column)
)
SELECT file_id, line_no, target_column, raw_value, text, CASE
    WHEN well_formed IS NOT TRUE THEN 'malformed_line'
    WHEN (rule LIKE 'TO_DATE%' OR target_column = 'birth_date')
         AND (length(text) <> 10 OR try_cast(text AS date)::varchar IS DISTINCT FROM text)
             THEN 'type'
    WHEN target_column = 'credit_limit'
        AND NOT regexp_full_match(text, '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'type'
    WHEN target_column = 'customer_id' AND text IS NULL THEN 'not_null'
    WHEN target_column = 'credit_limit'
         AND try_cast(text AS decimal(12, 2)) NOT BETWEEN 0 AND 1000000 THEN 'range'
END AS check_name
FROM ruled
