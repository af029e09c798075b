-- uses: customer_lines
-- uses: mapping_versions
-- The outcome and the values of every data line under each version of the mappings.
WITH present AS (
    SELECT DISTINCT file_id, unnest(names) AS source_column FROM customer_lines WHERE well_formed
), refused AS (
    SELECT DISTINCT version, file_id, true AS is_refused
    FROM (FROM customer_files, mapping_versions) ANTI JOIN present USING (file_id, source_column)
), slots AS (
    SELECT *, unnest(['customer_id', 'customer_name', 'birth_date', 'country_code', 'credit_limit'])
                  AS target_column
    FROM customer_lines, range(4) AS versions(version) WHERE NOT is_header
), ruled AS (
    SELECT *, nullif(texts[list_position(names, coalesce(source_column, chr(0)))], '') AS raw_value,
           nullif(CASE rule[:4] WHEN 'UPPE' THEN upper(raw_value)
                                WHEN 'TRIM' THEN trim(raw_value, ' ')
                                ELSE raw_value END, '') AS text,
           well_formed IS NOT TRUE
           OR (rule LIKE 'TO_DATE%' OR target_column = 'birth_date')
              AND (length(text) <> 10 OR try_cast(text AS date)::varchar IS DISTINCT FROM text)
           OR target_column = 'customer_id' AND text IS NULL
           OR target_column = 'credit_limit' AND NOT (
                  regexp_full_match(text, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                  AND try_cast(text AS decimal(12, 2)) BETWEEN 0 AND 1000000) AS fails
    FROM slots LEFT JOIN mapping_versions USING (version, target_column)
)
SELECT version, file_id, line_no,
       CASE WHEN bool_or(is_refused) THEN 'refused'
            WHEN bool_or(fails) THEN 'rejected' ELSE 'loaded' END AS outcome,
       max(text) FILTER (target_column = 'customer_id') AS customer_id,
       max(text) FILTER (target_column = 'customer_name') AS customer_name,
       try_cast(max(text) FILTER (target_column = 'birth_date') AS date) AS birth_date,
       max(text) FILTER (target_column = 'country_code') AS country_code,
       try_cast(max(text) FILTER (target_column = 'credit_limit') AS decimal(12, 2)) AS credit_limit
FROM ruled LEFT JOIN refused USING (version, file_id) GROUP BY ALL
