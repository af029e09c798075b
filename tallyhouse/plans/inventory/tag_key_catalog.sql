-- uses: resource_tags
WITH all_tags AS (
    SELECT 'job' AS kind, 'job ' || job_name AS item, unnest(map_keys(tags)) AS tag_key,
           unnest(map_values(tags)) AS tag_value
    FROM etl_jobs
    UNION ALL
    SELECT kind, 'resource ' || resource_id, tag_key, tag_value FROM resource_tags
), kinds AS (
    SELECT kind, count(*) AS items
    FROM (SELECT 'job' AS kind FROM etl_jobs UNION ALL SELECT kind FROM cloud_resources)
    GROUP BY ALL
)
SELECT kind, tag_key, row_number() OVER (PARTITION BY kind ORDER BY tag_key)::int AS key_position,
       count(DISTINCT item) AS tagged_items, tagged_items / items AS coverage,
       count(DISTINCT tag_value) AS distinct_values,
       count(*) OVER (PARTITION BY kind, lower(tag_key)) > 1 AS has_case_twin
FROM all_tags JOIN kinds USING (kind) GROUP BY kind, tag_key, items
