-- uses: account_rows
-- uses: member_listings
WITH unlisted AS (
    SELECT upper(trim(firmname, ' ')) AS firm_name, count(*) AS account_rows
    FROM account_rows ANTI JOIN member_listings USING (house, firm_id)
    WHERE firm_name <> '' GROUP BY ALL
), legal AS (
    SELECT DISTINCT upper(trim(firmleiname, ' ')) AS legal_name
    FROM firm_reference WHERE legal_name <> ''
), pairs AS (
    -- DuckDB counts edits in bytes, so each wider character of a pair gets a one-byte stand-in.
    SELECT firm_name, legal_name,
           array_to_string(
               list_distinct(regexp_extract_all(firm_name || legal_name, '[^\x00-\x7f]')), ''
           ) AS wide,
           'abcdefghijklmnopqrstuvwxyz' AS narrow,
           levenshtein(translate(firm_name, wide, narrow), translate(legal_name, wide, narrow))::int
               AS edit_distance
    FROM unlisted JOIN legal ON abs(length(firm_name) - length(legal_name)) <= 2
), closest AS (
    SELECT firm_name, legal_name, edit_distance FROM pairs WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY firm_name ORDER BY edit_distance, legal_name) = 1
)
SELECT * FROM unlisted LEFT JOIN closest USING (firm_name)
