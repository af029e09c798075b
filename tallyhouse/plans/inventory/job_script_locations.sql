WITH scripts AS (
    SELECT job_name, job_command.script_location AS script_location,
           if(script_location LIKE 's3://%', string_split(script_location[6:], '/'), NULL) AS parts
    FROM etl_jobs WHERE contains(job_name, 'datalake') AND job_command.script_location <> ''
)
SELECT job_name, script_location, parts[1] AS script_bucket,
       if(len(parts) > 1, array_to_string(parts[2:], '/'), NULL) AS script_key,
       if(len(parts) > 1, parts[-1], NULL) AS script_file
FROM scripts
