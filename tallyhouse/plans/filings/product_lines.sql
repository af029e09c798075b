-- uses: loaded_lines
-- uses: swap_fields
-- Lines with a product, and its fields from position 220 on: cut, and numbers in one spelling.
WITH cells AS (
    SELECT file_id, line_no, f, unnest(range(220, 279)) AS place
    FROM loaded_lines WHERE f[217] IS NOT NULL
), descriptions AS (
    SELECT file_id, line_no, list(
        if(type = 'int', try_cast(f[place] AS int)::varchar, f[place][:coalesce(max_length, 19)])
        ORDER BY place
    ) AS description
    FROM cells JOIN swap_fields USING (place) GROUP BY ALL
)
SELECT *, f[217][:12] AS upi FROM loaded_lines JOIN descriptions USING (file_id, line_no)
