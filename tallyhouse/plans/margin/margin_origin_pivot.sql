-- uses: segment_rows
SELECT business_date, segment,
       coalesce(sum(held) FILTER (origin = 'C'), 0) AS customer_margin,
       coalesce(sum(held) FILTER (origin = 'H'), 0) AS house_margin
FROM segment_rows GROUP BY ALL
