-- uses: resource_tags
WITH remaining AS (
    SELECT resource_id, tag_key, arg_max_null(tag_value, place) AS tag_value FROM resource_tags
    WHERE kind = 'bucket' AND NOT (lower(tag_key) = 'pii' AND trim(concat(tag_value), ' ') = '')
    GROUP BY ALL
)
SELECT *, 'kept' AS tag_change FROM remaining WHERE tag_key <> 'retention'
UNION ALL
SELECT resource_id, 'retention', '7y',
       CASE WHEN tag_key IS NULL THEN 'added' WHEN tag_value = '7y' THEN 'kept'
           ELSE 'overwritten' END
FROM cloud_resources LEFT JOIN (FROM remaining WHERE tag_key = 'retention') USING (resource_id)
WHERE kind = 'bucket'
