-- uses: job_inventory_by_role
SELECT job_name, unnest(tag_columns) AS column_name,
       generate_subscripts(tag_columns, 1)::int AS column_position, unnest(tag_values) AS cell
FROM job_inventory_by_role WHERE role_arn = 'arn:example:iam::000000000000:role/ingest'
