-- uses: split_filing_lines
-- uses: swap_fields
WITH cells AS (
    SELECT file_id, line_no, unnest(f) AS raw_value, generate_subscripts(f, 1) AS place
    FROM split_filing_lines WHERE line_no > 1
)
SELECT file_id, line_no, name AS column_name, type AS column_type, raw_value
FROM cells JOIN swap_fields USING (place)
WHERE raw_value IS NOT NULL AND NOT CASE type
    WHEN 'text' THEN true
    WHEN 'bigint' THEN regexp_full_match(raw_value, '-?[0-9]+')
        AND try_cast(raw_value AS bigint) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(raw_value, '-?[0-9]+')
        AND try_cast(raw_value AS int) IS NOT NULL
    WHEN 'decimal' THEN regexp_full_match(raw_value, '-?[0-9]{1,18}(\.[0-9]{1,10})?')
    WHEN 'date' THEN length(raw_value) = 10
        AND try_cast(raw_value AS date)::varchar IS NOT DISTINCT FROM raw_value
    WHEN 'timestamp' THEN length(raw_value) = 19
        AND try_cast(raw_value AS timestamp)::varchar IS NOT DISTINCT FROM raw_value
END
