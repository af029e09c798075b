-- uses: latest_runs
WITH roles AS (
    SELECT role_arn, list_sort(list_distinct(flatten(list(map_keys(tags))))) AS used_keys
    FROM etl_jobs GROUP BY ALL
)
SELECT job_name, role_arn, replace(split_part(role_arn, '/', -1), ':', '_') AS role_file,
       concat(job_command.command_name) AS command_name,
       concat(job_command.script_location) AS script_location,
       concat(job_command.python_version) AS python_version,
       max_capacity, number_of_workers, concat(worker_type) AS worker_type,
       concat(engine_version) AS engine_version, timeout_minutes,
       if(execution_property.enable_auto_scaling, 'Yes', 'No') AS auto_scaling,
       concat(run_state) AS last_run_status,
       concat(strftime(started_on, '%Y-%m-%d %H:%M:%S')) AS last_run_started_on,
       concat(strftime(completed_on, '%Y-%m-%d %H:%M:%S')) AS last_run_completed_on,
       concat(error_message) AS last_run_error,
       ['Tag_' || tag FOR tag IN used_keys] AS tag_columns,
       [concat(tags[tag]) FOR tag IN used_keys] AS tag_values
FROM etl_jobs JOIN roles USING (role_arn) LEFT JOIN latest_runs USING (job_name)
