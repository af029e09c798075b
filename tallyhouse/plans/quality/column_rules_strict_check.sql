-- uses: coded_values
SELECT column_name, sum(occurrences)::bigint AS checked_values,
       coalesce(sum(occurrences) FILTER (NOT is_allowed), 0)::bigint AS invalid_values,
       count(*) FILTER (NOT is_allowed) AS distinct_invalid,
       first(value ORDER BY occurrences DESC, value) FILTER (NOT is_allowed) AS top_invalid,
       invalid_values = 0 AS is_valid
FROM coded_values GROUP BY column_name
