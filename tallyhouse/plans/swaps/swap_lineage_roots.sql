-- uses: mart_lines
WITH RECURSIVE swaps AS (
    SELECT nullif(upper(trim(f[139][:52], ' ')), '') AS uti,
           min(nullif(upper(trim(f[137][:52], ' ')), '')) AS predecessor
    FROM mart_lines WHERE uti IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT uti, uti AS reached, [uti] AS trail FROM swaps
    UNION ALL
    SELECT w.uti, s.predecessor, list_append(trail, s.predecessor)
    FROM walks w JOIN swaps s ON s.uti = w.reached
    WHERE NOT list_contains(trail, s.predecessor)
), ends AS (
    SELECT w.uti, reached AS root_uti, len(trail)::int - 1 AS depth,
           s.uti IS NOT NULL AS root_reported
    FROM walks w LEFT JOIN swaps s ON s.uti = w.reached
    WHERE s.predecessor IS NULL
)
SELECT uti, root_uti, depth, root_reported, root_uti IS NULL AS circular
FROM swaps LEFT JOIN ends USING (uti)
