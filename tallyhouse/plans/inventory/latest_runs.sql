SELECT *, count(*) OVER (PARTITION BY job_name) AS runs FROM job_runs
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC NULLS LAST,
    run_id DESC) = 1
