-- uses: reportable
-- uses: member_listings
WITH conflicts AS (
    SELECT ref_date, house, firm_id, count(*)::int AS name_count,
           list(group_name ORDER BY group_name) FILTER (group_name IS NOT NULL) AS group_names
    FROM member_listings GROUP BY ALL HAVING count(*) > 1
)
SELECT *, (name_count - 1) * (
    SELECT coalesce(sum(held), 0) FROM reportable r
    WHERE business_date = ref_date AND r.house = c.house AND r.firm_id = c.firm_id
) AS overcounted_margin
FROM conflicts c
