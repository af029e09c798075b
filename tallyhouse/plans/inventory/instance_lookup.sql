-- uses: resource_tags
WITH terms AS (
    SELECT DISTINCT trim(unnest(string_split(tags['host'], ',')), ' ') AS term FROM etl_jobs
    EXCEPT SELECT ''
), instances AS (
    SELECT resource_id, instance_info AS i, (
        SELECT arg_min_null(tag_value, place) FROM resource_tags t
        WHERE t.resource_id = r.resource_id AND tag_key = 'Name'
    ) AS name
    FROM cloud_resources r WHERE kind = 'instance'
), matches AS (
    SELECT *, if(term = resource_id, 'id', 'name') AS matched_by
    FROM terms JOIN instances ON term IN (resource_id, name)
    QUALIFY matched_by = min(matched_by) OVER (PARTITION BY term)
), fields AS (
    SELECT term, resource_id,
           unnest(['InstanceId', 'Name', 'InstanceType', 'State', 'PrivateIpAddress',
                   'PublicIpAddress', 'AvailabilityZone']) AS field_name,
           matched_by,
           unnest([resource_id, concat(name), i.instance_type, i.instance_state, i.private_ip,
                   i.public_ip, i.placement.availability_zone]) AS field_value
    FROM matches
)
SELECT * FROM fields WHERE field_value <> '' OR field_name IN ('InstanceId', 'Name')
UNION ALL
SELECT term, NULL, NULL, 'none', NULL FROM terms ANTI JOIN matches USING (term)
