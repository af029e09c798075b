-- uses: latest_runs
SELECT job_name, coalesce(runs, 0) AS runs, run_id AS last_run_id, run_state AS last_state,
       started_on AS last_started_on
FROM etl_jobs LEFT JOIN latest_runs USING (job_name)
