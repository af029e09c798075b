-- uses: judged_products
SELECT audit_id, count(*) AS staged_rows,
       count(DISTINCT list_prepend(report_id, missing)) FILTER (missing <> [])
           AS mandatory_findings,
       count(DISTINCT list_prepend(report_id, invalid)) FILTER (invalid <> []) AS value_findings,
       mandatory_findings = 0 AS all_pass, value_findings = 0 AS val_pass,
       CASE WHEN NOT all_pass THEN 'reject' WHEN val_pass THEN 'accept'
            ELSE 'accept_with_notice' END AS decision
FROM judged_products GROUP BY audit_id
