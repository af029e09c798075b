-- uses: product_mandatory_findings
-- uses: product_allowed_value_findings
-- uses: product_file_decision
SELECT findings.*, decision
FROM (FROM product_mandatory_findings UNION ALL FROM product_allowed_value_findings) findings
JOIN product_file_decision USING (audit_id)
