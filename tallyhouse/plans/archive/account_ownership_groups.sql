WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT reporting_firm_id::varchar AS firm, account_code, owner_id FROM option_archive
        UNION
        SELECT reporting_firm_id, account_code, owner_id FROM future_archive
    ) WHERE COLUMNS(*) IS NOT NULL
), reached AS (
    SELECT DISTINCT owner_id, owner_id AS other FROM holdings
    UNION
    SELECT r.owner_id, b.owner_id
    FROM reached r JOIN holdings a ON a.owner_id = r.other
    JOIN holdings b USING (firm, account_code)
)
SELECT r.owner_id, min(other) AS group_id, count(DISTINCT other) AS group_owners,
       count(DISTINCT [firm, account_code]) AS group_accounts
FROM reached r JOIN holdings h ON h.owner_id = r.other
GROUP BY ALL
