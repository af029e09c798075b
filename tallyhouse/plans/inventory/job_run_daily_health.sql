WITH timed AS (
    SELECT *, if(run_state = 'SUCCEEDED' AND completed_on >= started_on,
                 epoch(completed_on - started_on), NULL) AS seconds
    FROM job_runs LEFT JOIN etl_jobs USING (job_name) WHERE started_on IS NOT NULL
)
SELECT started_on::date AS run_date, role_arn, count(*) AS runs, count(DISTINCT job_name) AS jobs,
       count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_state IN ('FAILED', 'TIMEOUT')) AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY run_date, role_arn
