-- uses: reportable
WITH counts AS (
    SELECT business_date, market, house, count(*) AS frequency FROM reportable GROUP BY ALL
)
SELECT *,
       100 * frequency::double / sum(frequency) OVER day AS pct,
       sum(frequency) OVER (day ORDER BY market, house)::bigint AS cumulative_frequency,
       100 * cumulative_frequency::double / sum(frequency) OVER day AS cumulative_pct
FROM counts
WINDOW day AS (PARTITION BY business_date)
