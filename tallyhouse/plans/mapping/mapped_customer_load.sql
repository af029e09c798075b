-- uses: customer_values
SELECT file_id, line_no,
       max(text) FILTER (target_column = 'customer_id') AS customer_id,
       max(text) FILTER (target_column = 'customer_name') AS customer_name,
       max(text) FILTER (target_column = 'birth_date')::date AS birth_date,
       max(text) FILTER (target_column = 'country_code') AS country_code,
       max(text) FILTER (target_column = 'credit_limit')::decimal(12, 2) AS credit_limit
FROM customer_values GROUP BY ALL HAVING count(check_name) = 0
