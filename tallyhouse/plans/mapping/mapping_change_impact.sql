-- uses: customer_lines_by_version
SELECT file_id, line_no, b.outcome AS outcome_before, a.outcome AS outcome_after,
       if(b.outcome = 'loaded' AND a.outcome = 'loaded', concat_ws(',',
           if(a.birth_date IS DISTINCT FROM b.birth_date, 'birth_date', NULL),
           if(a.country_code IS DISTINCT FROM b.country_code, 'country_code', NULL),
           if(a.credit_limit IS DISTINCT FROM b.credit_limit, 'credit_limit', NULL),
           if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
           if(a.customer_name IS DISTINCT FROM b.customer_name, 'customer_name', NULL)
       ), NULL) AS changed_columns
FROM customer_lines_by_version b JOIN customer_lines_by_version a USING (file_id, line_no)
WHERE b.version = 1 AND a.version = 0 AND (a.outcome <> b.outcome OR changed_columns <> '')
