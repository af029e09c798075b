-- uses: filing_names
-- uses: checked_lines
WITH layouts AS (
    SELECT file_id, len(f)::int AS layout FROM split_filing_lines
    WHERE line_no = 1 AND len(f) IN (216, 275, 278)
), counts AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (is_good) AS good
    FROM checked_lines GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (lines, good), coalesce(lines, 0) AS data_lines,
           CASE WHEN NOT name_ok THEN 'bad_name'
                WHEN asset_class NOT IN ('CO', 'CR', 'EQ', 'FX', 'IR') THEN 'bad_class'
                WHEN file_date IS NULL THEN 'bad_date'
                WHEN layout IS NULL THEN 'bad_layout'
                WHEN lines - good > 100000 THEN 'too_many_errors' END AS fault,
           if(fault LIKE 'bad%', NULL, coalesce(good, 0)) AS good_lines,
           data_lines - good_lines AS bad_lines
    FROM filing_names LEFT JOIN layouts USING (file_id) LEFT JOIN counts USING (file_id)
)
-- The current filing of a slice has recency 1.
SELECT *, if(fault IS NULL, row_number() OVER (
    PARTITION BY asset_class, filer, file_date, fault ORDER BY arrived_at DESC, file_id DESC
), NULL) AS recency
FROM judged
