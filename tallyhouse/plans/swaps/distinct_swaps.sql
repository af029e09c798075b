-- uses: mart_lines
-- The exact numbers that the estimate of distinct swaps aims at.
SELECT coalesce(asset_class, 'ALL') AS asset_class, count(*) AS mart_rows,
       count(DISTINCT record_key) AS swaps
FROM mart_lines GROUP BY ROLLUP (mart_lines.asset_class)
