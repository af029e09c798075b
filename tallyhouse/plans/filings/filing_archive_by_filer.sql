-- uses: filing_names
SELECT filer, count(DISTINCT file_id) AS filings, count(line_no) AS archived_lines,
       coalesce(sum(length(line_text)), 0)::bigint AS archived_chars,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM filing_names LEFT JOIN filing_lines USING (file_id)
WHERE name_ok GROUP BY ALL
