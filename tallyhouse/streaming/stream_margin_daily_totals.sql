-- uses: reportable
SELECT business_date, market, count(*) AS account_rows,
       sum(held) FILTER (origin = 'C') AS customer_margin,
       sum(held) FILTER (origin = 'H') AS house_margin, sum(held) AS total_margin
FROM reportable GROUP BY ALL
