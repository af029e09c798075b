-- uses: named_month_end_rows
-- uses: member_listings
WITH unmatched AS (
    SELECT business_date, house, firm_id, count(*) AS account_rows, sum(held) AS held
    FROM named_month_end_rows WHERE NOT is_listed GROUP BY ALL
)
SELECT *, (
    SELECT max(ref_date) FROM member_listings m
    WHERE m.house = u.house AND m.firm_id = u.firm_id AND ref_date < business_date
) AS last_listed
FROM unmatched u
