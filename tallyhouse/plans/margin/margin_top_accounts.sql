-- uses: reportable
SELECT business_date, market,
       row_number() OVER (
           PARTITION BY business_date, market ORDER BY held DESC, house, firm_id NULLS LAST, origin
       )::int AS account_rank,
       house, firm_id, origin, held
FROM reportable QUALIFY account_rank <= 5
