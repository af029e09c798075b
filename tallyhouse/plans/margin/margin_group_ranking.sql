-- uses: named_month_end_rows
WITH groups AS (
    SELECT business_date, group_name,
           sum(held) FILTER (segment = 'FO') AS customer_fo,
           sum(held) FILTER (segment = 'Swaps') AS customer_swaps,
           sum(held) AS customer_total
    FROM named_month_end_rows WHERE origin = 'C' GROUP BY ALL
)
SELECT *,
       row_number() OVER (day ORDER BY customer_fo DESC, group_name NULLS FIRST)::int AS fo_rank,
       row_number() OVER (day ORDER BY customer_swaps DESC, group_name NULLS FIRST)::int
           AS swaps_rank,
       row_number() OVER (day ORDER BY customer_total DESC, group_name NULLS FIRST)::int
           AS total_rank
FROM groups
WINDOW day AS (PARTITION BY business_date)
