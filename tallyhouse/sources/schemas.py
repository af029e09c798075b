"""DDL schemas for the input tables."""

MARGIN_ACCOUNTS_SCHEMA = """
    reportingdate date, clearingorganizationid string, marketsegment string, clearingfirmid string,
    firmname string, clearingfundsegregationtype string, totalmarginamount decimal(18,2)
"""

FIRM_REFERENCE_SCHEMA = """
    ref_date date, clearingorganizationid string, clearingfirmid string, firmparentname string,
    firmleiname string
"""

OPTION_ARCHIVE_SCHEMA = """
    id bigint, reporting_firm_id bigint, account_code string, contract_market_code string,
    futures_expiration_date date, option_class_code string, expiration_id_date date,
    put_call_indicator string, strike_price decimal(18,2), delta_factor decimal(18,2),
    report_date date, long_qty int, short_qty int, account_type_code string,
    special_account_name string, owner_id string, trader_suffix string, trader_name string,
    classification_code string, commercial_flag boolean, country_code string, state_code string
"""

FUTURE_ARCHIVE_SCHEMA = """
    id bigint, reporting_firm_id string, account_code string, contract_market_code string,
    futures_expiration_date date, report_date date, long_qty double, short_qty double,
    account_type_code string, special_account_name string, owner_id string, trader_suffix string,
    trader_name string, classification_code string, commercial_flag string, country_code string,
    state_code string, notices_issued int, notices_stopped int, xfcs_bought int, xfcs_sold int
"""

PRODUCT_STAGE_SCHEMA = """
    audit_id bigint, submitter_id string, file_date date, currency string, product_code string,
    instrument_code string, product_description string, option_type string,
    settlement_instr_product_type string, product_type string, contract_date date,
    exchange_code string, contract_multiplier decimal(18,6), uic string, uic_order_book string,
    cfi_code string, clearing_business_date date, last_trading_date date,
    settlement_put_call_indicator string, negative_price_eligibility string, report_id string,
    status string, unit_of_measure string, assignment_method string, match_algo string,
    unit_of_measure_quantity decimal(18,6), settlement_method string, tick_increment decimal(18,6),
    option_expiration_type string, list_method string, flexible_product_eligibility_ind string,
    flex_indicator string, flow_schedule_type string, settlement_determination_method string,
    position_limit_linked_product string, filac_official_product_name string,
    minimum_tick_value decimal(18,6), option_payout_type string,
    contrary_instructions_allowed string, currency_inversion string,
    settlement_calculation_method string, spot_period string, active_month string, uic_type string
"""

LANDING_FILES_SCHEMA = """
    file_id bigint, bucket_name string, object_key string, size_bytes bigint,
    arrived_at timestamp_ntz
"""

FILE_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

COLUMN_MAPPINGS_SCHEMA = """
    mapping_id bigint, table_name string, source_column string, target_column string,
    source_data_type string, target_data_type string, transformation_rule string,
    is_active boolean, created_date timestamp_ntz, modified_date timestamp_ntz
"""

ETL_JOBS_SCHEMA = """
    job_name string, role_arn string,
    job_command struct<command_name string, script_location string, python_version string>,
    max_capacity double, number_of_workers int, worker_type string, engine_version string,
    timeout_minutes int, execution_property struct<enable_auto_scaling boolean>,
    tags map<string, string>
"""

JOB_RUNS_SCHEMA = """
    run_id bigint, job_name string, run_state string, started_on timestamp_ntz,
    completed_on timestamp_ntz, error_message string
"""

CLOUD_RESOURCES_SCHEMA = """
    resource_id string, kind string, group_name string,
    tags array<struct<tag_key string, tag_value string>>,
    permissions array<struct<
        protocol string, from_port int, to_port int,
        ip_ranges array<struct<cidr string, description string>>>>,
    instance_info struct<
        instance_type string, instance_state string, private_ip string, public_ip string,
        placement struct<availability_zone string>>,
    cluster_info struct<
        node_type string, cluster_status string, master_username string, db_name string,
        endpoint struct<address string, port int>, number_of_nodes int, vpc_id string>
"""

SOURCE_FILES_SCHEMA = (
    "file_id bigint, table_name string, object_key string, arrived_at timestamp_ntz"
)

INPUT_SCHEMAS = {
    "margin_accounts": MARGIN_ACCOUNTS_SCHEMA,
    "firm_reference": FIRM_REFERENCE_SCHEMA,
    "option_archive": OPTION_ARCHIVE_SCHEMA,
    "future_archive": FUTURE_ARCHIVE_SCHEMA,
    "product_stage": PRODUCT_STAGE_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "filing_lines": FILE_LINES_SCHEMA,
    "feed_lines": FILE_LINES_SCHEMA,
    "column_mappings": COLUMN_MAPPINGS_SCHEMA,
    "rule_mappings": COLUMN_MAPPINGS_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "source_lines": FILE_LINES_SCHEMA,
    "etl_jobs": ETL_JOBS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "cloud_resources": CLOUD_RESOURCES_SCHEMA,
}
