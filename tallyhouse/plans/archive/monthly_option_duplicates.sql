-- uses: option_sets
-- The fixed columns of the run log; its times differ from run to run.
WITH months AS (
    SELECT unnest(generate_series(DATE '2023-09-01', DATE '2025-02-01', INTERVAL 1 MONTH))::date
               AS first_day
)
SELECT row_number() OVER (ORDER BY first_day)::int AS log_id, first_day AS report_date,
       'Success' AS status,
       (SELECT coalesce(sum(copies - 1), 0)::bigint FROM option_sets s
        WHERE date_trunc('month', s.report_date) = first_day) AS duplicates_found,
       NULL::varchar AS error_message
FROM months
