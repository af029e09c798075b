"""Search and flatten the nested resource metadata in `cloud_resources`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tags import get_first_tag_value
from tallyhouse.functions.text import empty_to_null, null_to_empty
from tallyhouse.operators.joins import lookup_with_fallback

# Maps the cluster inventory's columns to their CSV header names.
CLUSTER_HEADER = {
    "cluster_identifier": "ClusterIdentifier",
    "node_type": "NodeType",
    "cluster_status": "ClusterStatus",
    "master_username": "MasterUsername",
    "db_name": "DBName",
    "endpoint_address": "EndpointAddress",
    "endpoint_port": "Port",
    "number_of_nodes": "NumberOfNodes",
    "vpc_id": "VpcId",
}

# Maps optional output fields to their paths in the `instance_info` struct.
_INSTANCE_DETAILS = {
    "InstanceType": "instance_type",
    "State": "instance_state",
    "PrivateIpAddress": "private_ip",
    "PublicIpAddress": "public_ip",
    "AvailabilityZone": "placement.availability_zone",
}


def filter_by_kind(resources: DataFrame, kind: str) -> DataFrame:
    """Return the resources of the given kind."""
    return resources.filter(F.col("kind") == kind)


def find_rules_by_cidr(resources: DataFrame, cidr: str) -> DataFrame:
    """Return one row for each exact match of `cidr` in a security group's permissions."""
    ports = (
        F.expr(f"coalesce(string({column}), 'None')")
        for column in ("from_port", "to_port")
    )
    return (
        filter_by_kind(resources, "security_group")
        .select("resource_id", "group_name", F.inline("permissions"))
        .select("*", F.inline("ip_ranges"))
        .filter(F.col("cidr") == cidr)
        .select(
            F.col("resource_id").alias("group_id"),
            "group_name",
            "protocol",
            F.concat_ws(" - ", *ports).alias("port_range"),
            "cidr",
            null_to_empty("description").alias("description"),
        )
    )


def extract_host_terms(jobs: DataFrame) -> DataFrame:
    """Return each distinct `term` in the jobs' comma-separated `host` tags."""
    hosts = jobs.select(F.explode(F.split(F.col("tags")["host"], ",")))
    return (
        hosts.select(F.trim("col").alias("term")).filter(F.col("term") != "").distinct()
    )


def describe_instances(terms: DataFrame, resources: DataFrame) -> DataFrame:
    """Return field/value rows for the instances matching each search term.

    Matches by instance ID, falling back to all instances with that name. An unmatched term
    produces one row with a null field.
    """
    instances = filter_by_kind(resources, "instance").select(
        "resource_id",
        get_first_tag_value("tags", "Name").alias("name"),
        "instance_info",
    )
    values = {
        "InstanceId": F.col("resource_id"),
        "Name": F.when(F.isnotnull("resource_id"), null_to_empty("name")),
        **{
            name: empty_to_null(f"instance_info.{path}")
            for name, path in _INSTANCE_DETAILS.items()
        },
    }
    fields = F.map_filter(
        F.map_from_arrays(F.lit(list(values)), F.array(*values.values())),
        lambda _, value: value.isNotNull(),
    )
    return (
        lookup_with_fallback(
            terms, "term", instances, {"id": "resource_id", "name": "name"}
        )
        .select("*", F.explode_outer(fields).alias("field_name", "field_value"))
        .fillna({"matched_by": "none"})
        .select("term", "resource_id", "field_name", "matched_by", "field_value")
    )


def flatten_clusters(resources: DataFrame) -> DataFrame:
    """Return one flattened row per warehouse cluster, with null for missing fields."""
    return filter_by_kind(resources, "cluster").select(
        F.col("resource_id").alias("cluster_identifier"),
        "cluster_info.node_type",
        "cluster_info.cluster_status",
        "cluster_info.master_username",
        "cluster_info.db_name",
        F.col("cluster_info.endpoint.address").alias("endpoint_address"),
        F.col("cluster_info.endpoint.port").alias("endpoint_port"),
        "cluster_info.number_of_nodes",
        "cluster_info.vpc_id",
    )
