-- uses: checked_filings
WITH withdrawn AS (
    SELECT file_id FROM checked_filings
    WHERE fault IS NULL AND arrived_at < '2024-12-05'
      AND file_date BETWEEN '2024-11-28' AND '2024-12-02'
    QUALIFY recency = min(recency) OVER (PARTITION BY asset_class, filer, file_date)
), judged AS (
    SELECT *, CASE WHEN file_id IN (FROM withdrawn) THEN 'withdrawn'
                   WHEN recency = 1 THEN 'current' ELSE 'superseded' END AS state
    FROM checked_filings WHERE fault IS NULL
)
SELECT file_id, asset_class, filer, file_date, state,
       if(state = 'current', good_lines, 0) AS stage_rows, stage_rows AS mart_rows
FROM judged
