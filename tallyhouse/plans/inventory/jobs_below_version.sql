WITH versions AS (SELECT job_name, coalesce(engine_version, '0.9') AS engine_version FROM etl_jobs)
SELECT * FROM versions WHERE regexp_full_match(engine_version, ' *0*[012](\.[0-9]+)? *')
