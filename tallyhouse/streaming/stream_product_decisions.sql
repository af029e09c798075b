-- uses: judged_products
SELECT audit_id, count(*) AS staged_rows, count(*) FILTER (missing <> []) AS missing_rows,
       count(*) FILTER (invalid <> []) AS invalid_rows,
       CASE WHEN missing_rows > 0 THEN 'reject' WHEN invalid_rows > 0 THEN 'accept_with_notice'
            ELSE 'accept' END AS decision
FROM judged_products GROUP BY audit_id
