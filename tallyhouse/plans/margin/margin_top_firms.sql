-- uses: segment_rows
WITH firms AS (
    SELECT business_date, segment, firmname, coalesce(sum(held), 0) AS margin
    FROM segment_rows WHERE firmname IS NOT NULL GROUP BY ALL
)
SELECT business_date, segment,
       row_number() OVER (PARTITION BY business_date, segment ORDER BY margin DESC, firmname)::int
           AS firm_rank,
       firmname, margin
FROM firms QUALIFY firm_rank <= 5
