-- uses: mart_lines
-- uses: swap_fields
WITH places AS (
    SELECT asset_class, layout, unnest(f) AS text, unnest(range(1, 279)) AS place FROM mart_lines
), cells AS (
    SELECT asset_class, place, if(layout = 216 AND place IN (75, 76), NULL, length(text)) AS size
    FROM places
)
SELECT asset_class, place::int AS field_position, name AS field_name, count(*) AS mart_rows,
       count(size) AS filled, max(size)::int AS max_length,
       count(*) FILTER (size > swap_fields.max_length) AS cut_values
FROM cells JOIN swap_fields USING (place) GROUP BY ALL
