-- uses: checked_filings
SELECT file_id, fault IS NULL AS succeeded,
       if(succeeded, 'Data load completed successfully.', 'Data load failed.') AS subject,
       'Data load of file - ' || file_name || if(
           succeeded, ' - completed successfully.', ' - failed. The error message is - ' || fault
       ) AS body
FROM checked_filings
