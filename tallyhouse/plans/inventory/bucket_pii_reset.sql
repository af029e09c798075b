-- uses: resource_tags
WITH bucket_tags AS (
    SELECT resource_id, tag_key, arg_max_null(tag_value, place) AS value
    FROM resource_tags WHERE kind = 'bucket' GROUP BY ALL
)
SELECT resource_id, tag_key, if(tag_key = 'pii', '', value) AS tag_value FROM bucket_tags
QUALIFY bool_or(tag_key = 'pii' AND lower(value) = 'no') OVER (PARTITION BY resource_id)
