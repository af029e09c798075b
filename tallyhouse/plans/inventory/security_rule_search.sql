WITH granted AS (
    SELECT resource_id, group_name, unnest(permissions) AS p
    FROM cloud_resources WHERE kind = 'security_group'
), ranges AS (
    SELECT *, unnest(p.ip_ranges) AS r FROM granted
)
SELECT resource_id AS group_id, group_name, p.protocol,
       coalesce(p.from_port::varchar, 'None') || ' - ' || coalesce(p.to_port::varchar, 'None')
           AS port_range,
       r.cidr, concat(r.description) AS description
FROM ranges WHERE r.cidr = '203.0.113.0/32'
