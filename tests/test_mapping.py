"""Tests for loads driven by the control table. All customers and mappings are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow
import pyarrow.parquet
import pytest

from tallyhouse.plans.mapping import changes, jobs, load
from tallyhouse.plans.mapping.changes import (
    AddMapping,
    ChangeRequest,
    SetActive,
    SetRule,
    SetSource,
)
from tallyhouse.plans.mapping.control import open_plan
from tallyhouse.plans.mapping.records import read_source
from tallyhouse.plans.mapping.targets import CUSTOMERS
from tests.awkward_tables import CUSTOMER_MAPPINGS
from tests.deliveries import Deliveries
from tests.support import (
    csv_records,
    create_input_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

RECORDS = [
    {"credit_lim": "5.5", "born_on": "2000-01-02", "full_nm": "ann", "acct_ref": "c1"},
    {"credit_lim": "-1", "born_on": "", "full_nm": "bob", "acct_ref": "c2"},
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_load_is_idempotent_and_consistent_across_formats(
    spark, store, tmp_path, file_format
):
    path = tmp_path / f"source/customers.{file_format}"
    path.parent.mkdir()
    if file_format == "parquet":
        pyarrow.parquet.write_table(pyarrow.Table.from_pylist(RECORDS), path)
    elif file_format == "json":
        path.write_text("\n".join(map(json.dumps, RECORDS)))
    else:
        path.write_text(
            "\n".join(map(",".join, [RECORDS[0], *(r.values() for r in RECORDS)]))
        )
    input_dir = write_tables(tmp_path / "data", column_mappings=CUSTOMER_MAPPINGS)

    for _ in range(2):
        target_df = jobs.mapped_customer_load(
            spark, input_dir, CUSTOMERS, str(path.parent), file_format, store.root
        )
    loaded_rows = collect_sorted_rows(target_df.drop("file_id", "line_no"))
    assert loaded_rows == [("c1", "ANN", date(2000, 1, 2), None, Decimal("5.5"))]
    (rejected_row,) = store.read(load.rejects_table_name(CUSTOMERS)).collect()
    assert (rejected_row.target_column, rejected_row.check_name) == (
        "credit_limit",
        "range",
    )
    assert "bob" in rejected_row.line_text


def test_generic_load_applies_custom_rules_and_picks_up_new_mappings(
    spark, store, tmp_path
):
    column_specs = [
        ("no", "branch no", "int", "source_column * 2"),
        ("opened", "opened_on", "date", "TO_DATE(source_column, 'DD.MM.YYYY')"),
        ("city", "city", "varchar(5)", "initcap(source_column) -- as on letters"),
        ("city", "city", "varchar", "no_such_function(source_column)"),
        ("city", "area", "polygon", None),
        ("no", "Line_No", "int", None),
        ("open", "is_open", "boolean", None),
    ]
    mappings = [
        (i, "branch", *spec[:2], None, *spec[2:], True)
        for i, spec in enumerate(column_specs)
    ]
    files = Deliveries()

    def run_load(run_name, column_mappings):
        tables = {"landing_files": files.arrivals, "feed_lines": files.lines}
        input_dir = write_tables(
            tmp_path / run_name, column_mappings=column_mappings, **tables
        )
        return jobs.mapped_load_any_table(
            spark, input_dir, "branch", store_dir=store.root
        )

    files.add(
        "branch/1.csv", "city,no,opened", "oslo,4,31.01.2020", "bergen,x,30.02.2020"
    )
    assert run_load("first", mappings[:-1]).columns[2:] == [
        "branch no",
        "opened_on",
        "city",
    ]
    files.add(
        "branch/2.json", '{"city": "moss", "no": null, "opened": "", "open": "Y"}'
    )
    assert collect_sorted_rows(run_load("second", mappings)) == [
        (1, 2, 8, date(2020, 1, 31), "Oslo", None),
        (2, 1, None, None, "Moss", True),
    ]
    rejects = collect_sorted_rows(
        store.read(load.rejects_table_name("branch")), "target_column", "check_name"
    )
    assert rejects == [("branch no", "type"), ("city", "length"), ("opened_on", "type")]
    assert collect_sorted_rows(
        store.read(load.problems_table_name("branch")), "mapping_id"
    ) == [(3,), (4,), (5,)]


def test_generic_load_matches_customer_load_on_valid_rows(spark, data_dir):
    customers_df = jobs.mapped_customer_load(spark, data_dir)
    generic_df = jobs.mapped_load_any_table(spark, data_dir).select(
        *customers_df.columns
    )
    valid_filter = (
        "customer_id IS NOT NULL AND coalesce(credit_limit, 0) BETWEEN 0 AND 1000000"
    )
    assert collect_sorted_rows(generic_df.filter(valid_filter)) == collect_sorted_rows(
        customers_df
    )


def test_table_without_mappings_raises_lookup_error(spark):
    with pytest.raises(LookupError, match="unknown"):
        open_plan(
            create_input_df(spark, "column_mappings", CUSTOMER_MAPPINGS), "unknown"
        )


def test_unmapped_target_columns_and_invalid_rules_are_reported(
    spark, awkward_dir, tmp_path
):
    jobs.mapping_source_check(spark, awkward_dir, output_dir=str(tmp_path))
    _, *problems = csv_records(tmp_path / "mapping_problems")
    assert [problem[:2] for problem in problems] == [
        ["credit_limit", "7"],
        ["country_code", ""],
    ]


def test_only_modified_mappings_are_timestamped_and_logged(spark, store):
    changes.import_control_table(
        store, create_input_df(spark, "column_mappings", CUSTOMER_MAPPINGS)
    )
    requested_changes = [
        SetRule(CUSTOMERS, "full_nm", "customer_name", None),
        SetActive(CUSTOMERS, "cntry", "country_code", False),
        AddMapping(CUSTOMERS, "fax", "fax_number"),
    ]
    first_run_at = datetime(2025, 1, 1)
    for run_at in (first_run_at, datetime(2025, 6, 1)):
        changes.change_mappings(store, ChangeRequest("ann", requested_changes), run_at)

    modified_dates = collect_sorted_rows(
        store.read(changes.CONTROL_TABLE), "mapping_id", "modified_date"
    )
    assert modified_dates == [
        (key, first_run_at if key in (3, 5, 9) else None) for key in range(1, 10)
    ]
    log_df = store.read(changes.CHANGE_LOG)
    assert collect_sorted_rows(
        log_df, "mapping_id", "old.transformation_rule", "new.is_active"
    ) == [
        (3, "UPPER(source_column)", True),
        (5, None, False),
        (9, None, True),
    ]
    assert set(collect_sorted_rows(log_df, "changed_by", "changed_at")) == {
        ("ann", first_run_at)
    }


def test_parquet_load_casts_losslessly_and_prunes_unmapped_columns(spark, tmp_path):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 500_000)
    columns = {
        "sum": [12345678.5, 0.125],
        "at": [timestamp] * 2,
        "n": [7.0, 7.5],
        "memo": ["a", "b"],
    }
    pyarrow.parquet.write_table(pyarrow.table(columns), tmp_path / "payments.parquet")
    types = {"sum": "decimal(12,2)", "at": "timestamp", "n": "int"}
    mappings = [
        (1, "paid", name, name, None, data_type, None, True)
        for name, data_type in types.items()
    ]
    plan = open_plan(create_input_df(spark, "column_mappings", mappings), "paid")
    source = read_source(spark, str(tmp_path), "parquet")
    mapped_df = load.map_records(
        source.records(source.files, plan.source_columns), plan
    )

    assert collect_sorted_rows(mapped_df.filter("failures IS NULL"), "record.*") == [
        (12345678.5, timestamp, 7)
    ]
    assert collect_sorted_rows(
        mapped_df.filter("record IS NULL"), "failures.target_column"
    ) == [(["sum", "n"],)]
    assert "memo" not in get_physical_plan(mapped_df)


def test_intentional_nulls_are_loaded_and_rule_errors_are_rejected(
    spark, store, tmp_path
):
    column_mappings = [
        (9, "pay", "note", "note", None, None, "upper(source_column)", True)
    ]
    rule_mappings = [
        (1, "pay", "note", "note", None, None, "NULLIF(source_column, 'N/A')", True),
        (
            2,
            "pay",
            "parts",
            "share",
            None,
            "decimal(4,2)",
            "1 / int(source_column)",
            True,
        ),
        (
            3,
            "pay",
            "day",
            "at",
            None,
            "timestamp",
            "TO_DATE(source_column, 'YYYY-MM-DD')",
            True,
        ),
    ]
    lines = ["note,parts,day", "N/A,4,2024-01-02", "late,,", "zero,0,", "word,x,"]
    input_dir = write_tables(
        tmp_path / "data",
        column_mappings=column_mappings,
        rule_mappings=rule_mappings,
        source_files=[(1, "pay", "1.csv"), (2, "pay", "2.csv"), (3, "PAY", "3.csv")],
        source_lines=[(1, line_no, text) for line_no, text in enumerate(lines, 1)],
    )
    assert collect_sorted_rows(
        jobs.mapped_tables_load(spark, input_dir, store.root)
    ) == [
        (1, "pay", "loaded", 2, 2),
        (2, "pay", "refused", 0, 0),
        (3, "PAY", "unmapped", 0, 0),
    ]
    assert collect_sorted_rows(load.read_target(store, "pay")) == [
        (1, 2, None, 0.25, datetime(2024, 1, 2)),
        (1, 3, "late", None, None),
    ]


def test_reload_after_mapping_fix_matches_fresh_load(spark, store, tmp_path):
    files = Deliveries()
    files.add("customer_master/1.csv", "ref,limit", "c1,5", "c2, 6 ", "c3,-1")
    files.add("customer_master/2.csv", "ref,limit,lim", "c4,7,7", "c5, 8, 8", "c6")

    def write_inputs(dir_name, source_column, rule):
        mappings = [
            (1, CUSTOMERS, "ref", "customer_id", None, None, None, True),
            (2, CUSTOMERS, source_column, "credit_limit", None, None, rule, True),
        ]
        tables = {"landing_files": files.arrivals, "feed_lines": files.lines}
        return write_tables(tmp_path / dir_name, column_mappings=mappings, **tables)

    mapping_key = (CUSTOMERS, None, "credit_limit")
    trim_rule = "TRIM(source_column)"
    requests = [
        ChangeRequest(
            "eve", [SetActive(*mapping_key, False)], approved=False, request_id="0"
        ),
        ChangeRequest("ann", [SetSource(*mapping_key, "limit")], request_id="1"),
        ChangeRequest("bob", [SetRule(*mapping_key, trim_rule)], request_id="2"),
    ]
    faulty_dir = write_inputs("faulty", "lim", None)
    for _ in range(2):
        result_df = jobs.mapping_change_reload(
            spark, faulty_dir, CUSTOMERS, requests, store_dir=store.root
        )
    assert collect_sorted_rows(result_df, "customer_id", "run_no", "changed_by") == [
        ("c1", 2, "ann"),
        ("c2", 3, "bob"),
        ("c4", 1, None),
        ("c5", 3, "bob"),
    ]
    assert collect_sorted_rows(store.read(changes.CHANGE_LOG), "changed_by") == [
        ("ann",),
        ("bob",),
    ]
    counts = collect_sorted_rows(
        store.read(load.files_table(CUSTOMERS)), "loaded_records", "rejected_records"
    )
    assert counts == [(2, 1), (2, 1)]
    corrected_dir = write_inputs("mended", "limit", trim_rule)
    for job in (jobs.mapped_customer_load, jobs.mapped_load_rejects):
        assert collect_sorted_rows(
            job(spark, faulty_dir, store_dir=store.root)
        ) == collect_sorted_rows(job(spark, corrected_dir))
