SELECT DISTINCT ref_date, clearingorganizationid AS house, clearingfirmid AS firm_id,
       coalesce(nullif(trim(firmparentname, ' '), ''),
                nullif(trim(firmleiname, ' '), '')) AS group_name
FROM firm_reference
WHERE clearingorganizationid IS NOT NULL AND clearingfirmid IS NOT NULL
