SELECT row_number() OVER (ORDER BY started_on DESC NULLS LAST, run_id DESC)::int AS run_rank,
       run_id,
       job_name, role_arn, run_state, started_on,
       string_split(error_message, chr(10))[1] AS error_line
FROM job_runs LEFT JOIN etl_jobs USING (job_name)
WHERE run_state IN ('FAILED', 'TIMEOUT') QUALIFY run_rank <= 100
