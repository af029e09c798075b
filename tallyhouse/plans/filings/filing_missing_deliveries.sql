-- uses: checked_filings
WITH senders AS (
    SELECT DISTINCT asset_class, filer, min(file_date) OVER () AS first_day,
           max(file_date) OVER () AS final_day
    FROM checked_filings WHERE fault IS NULL
), expected AS (
    SELECT asset_class, filer,
           unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::date AS file_date
    FROM senders
), delivered AS (
    SELECT asset_class, filer, file_date, count(file_id) AS filings,
           min(arrived_at) FILTER (fault IS NULL) AS first_loadable_at
    FROM expected LEFT JOIN checked_filings USING (asset_class, filer, file_date)
    WHERE isodow(file_date) <= 5 GROUP BY ALL
)
SELECT asset_class, filer, file_date,
       CASE WHEN filings = 0 THEN 'missing'
            WHEN first_loadable_at IS NULL THEN 'unusable'
            WHEN first_loadable_at >= file_date + 2 THEN 'late' END AS problem,
       filings, first_loadable_at
FROM delivered WHERE problem IS NOT NULL
