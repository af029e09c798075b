WITH listed AS (
    SELECT resource_id, kind, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM cloud_resources
)
SELECT resource_id, kind, place, tag.tag_key, tag.tag_value
FROM listed WHERE tag.tag_key IS NOT NULL
