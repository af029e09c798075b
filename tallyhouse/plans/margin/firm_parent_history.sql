-- uses: member_listings
WITH snapshots AS (
    SELECT house, firm_id, ref_date, min(group_name) AS group_name FROM member_listings GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY house, firm_id ORDER BY ref_date)
              - row_number() OVER (PARTITION BY house, firm_id, group_name ORDER BY ref_date)
                  AS island
    FROM snapshots
), periods AS (
    SELECT house, firm_id, group_name, min(ref_date) AS valid_from, count(*)::int AS snapshots
    FROM islands GROUP BY house, firm_id, group_name, island
)
SELECT house, firm_id, valid_from,
       lead(valid_from) OVER (PARTITION BY house, firm_id ORDER BY valid_from) AS valid_to,
       group_name, snapshots
FROM periods
