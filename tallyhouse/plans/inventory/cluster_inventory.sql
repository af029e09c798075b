SELECT resource_id AS cluster_identifier, cluster_info.node_type, cluster_info.cluster_status,
       cluster_info.master_username, cluster_info.db_name,
       cluster_info.endpoint.address AS endpoint_address,
       cluster_info.endpoint.port AS endpoint_port,
       cluster_info.number_of_nodes, cluster_info.vpc_id
FROM cloud_resources WHERE kind = 'cluster'
