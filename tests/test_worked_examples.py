"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime
from hashlib import md5

import pytest

from tallyhouse.cli import JOBS
from tests.deliveries import Deliveries, make_swap_line
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 11, day) for day in (25, 26, 27))
MONTH_ENDS = [date(2024, month, 28) for month in range(1, 6)]


def filings() -> dict:
    def make_swap(uti, notional, counterparty="p", **fields):
        return make_swap_line(
            uti=uti,
            notlamtleg1=notional,
            notlccyleg1="USDX",
            cp1=counterparty,
            **fields,
        )

    builder = Deliveries()
    builder.filing(
        "IR_A_20241125",
        make_swap("same", "10.0"),
        make_swap("raised", "1"),
        make_swap("gone", "1"),
    )
    builder.filing(
        "IR_A_20241125",
        make_swap("same", "10", cld="Y", upi="U", dsbprd="fixed"),
        make_swap("raised", "20", upi="U", dsbprd="float", dsblvl="top"),
        make_swap("added", "5", upi="V", dsbgrp="one"),
        make_swap("bad", "N/A"),
    )
    counterparty_swaps = (
        make_swap("own", str(amount), f"party {amount}") for amount in range(1, 6)
    )
    builder.filing(
        "IR_B_20241125",
        make_swap(" ADDED ", "35", upi="V", dsbgrp="two"),
        *counterparty_swaps,
    )
    builder.filing(
        "IR_A_20241127", make_swap("same", "10"), make_swap("fresh", ""), hour=72
    )
    builder.add("filings/SDROS_IR_B_20241126.zip", "wrong|header")
    return {"landing_files": builder.arrivals, "filing_lines": builder.lines}


def make_position_tables() -> dict:
    def make_position(row_id, owner_id, long_qty, short_qty, **extra_fields):
        key_fields = {
            "report_date": MONDAY,
            "contract_market_code": "M",
            "owner_id": owner_id,
        }
        return {
            "id": row_id,
            "long_qty": long_qty,
            "short_qty": short_qty,
            **key_fields,
            **extra_fields,
        }

    futures = [
        make_position(row_id, f"t{row_id}", row_id, None) for row_id in range(1, 6)
    ]
    futures += [
        make_position(6, "t5", 5, None),
        make_position(7, None, 2, 0),
        make_position(8, None, 3, 0),
    ]
    options = [
        make_position(
            1, "t1", 10, 4, delta_factor=-1, trader_name="ann ", state_code=""
        ),
        make_position(2, "t1", 10, 4, delta_factor=-1, trader_name="ANN"),
        make_position(3, "t1", 10, 4, delta_factor=-1, trader_name="ANN"),
        make_position(4, "t9", 7, None),
    ]
    return {"future_archive": futures, "option_archive": options}


def make_platform_tables() -> dict:
    def make_instance(resource_id, *tags, **info):
        tag_structs = [{"tag_key": key, "tag_value": value} for key, value in tags]
        return dict(
            resource_id=resource_id,
            kind="instance",
            tags=tag_structs,
            instance_info=info,
        )

    resources = [
        make_instance(
            "i-1",
            ("Name", "web"),
            ("Name", "second"),
            instance_type="small",
            public_ip="",
        ),
        make_instance("i-2", ("Name", "i-1"), ("name", None)),
    ]
    jobs = [
        {"job_name": "load", "tags": [("host", "i-1, web,,second")]},
        {"job_name": "idle"},
    ]
    return {"cloud_resources": resources, "etl_jobs": jobs}


def make_firm_tables() -> dict:
    parent_names = [(0, " Acme "), (1, "Zenith"), (1, "Acme"), (2, ""), (4, "Acme")]
    return {
        "firm_reference": [
            (MONTH_ENDS[idx], "CME", "7", name, "Legal") for idx, name in parent_names
        ]
    }


EXPECTED = {
    "swap_notional_summary": [
        (MONDAY, "IR", "USD", 8, 80, 10, 79 / 80),
        (WEDNESDAY, "IR", "USD", 2, 10, 0, 1.0),
    ],
    "swap_daily_turnover": [
        ("IR", "A", MONDAY, None, 3, 3, 0, 0),
        ("IR", "A", WEDNESDAY, MONDAY, 2, 1, 2, 1),
        ("IR", "B", MONDAY, None, 6, 6, 0, 0),
    ],
    "swap_key_collisions": [(MONDAY, md5(b"PADDED").hexdigest(), 2, 2, ["A", "B"])],
    "filing_redelivery_diff": [("IR", "A", MONDAY, 2, 1, 1, 1, 1, 1)],
    "filing_missing_deliveries": [
        ("IR", "A", TUESDAY, "missing", 0, None),
        ("IR", "A", WEDNESDAY, "late", 1, datetime(2024, 11, 29)),
        ("IR", "B", TUESDAY, "unusable", 1, None),
        ("IR", "B", WEDNESDAY, "missing", 0, None),
    ],
    "filing_product_conflicts": [("U", 2, 2, ["dsblvl", "dsbprd"])],
    "trader_net_positions": [
        (MONDAY, "M", "t1", 1.0, -12, 1, 2),
        *(
            (MONDAY, "M", f"t{long_qty}", float(long_qty), 0, 1, 0)
            for long_qty in range(2, 6)
        ),
        (MONDAY, "M", "t9", 0.0, 0, 0, 1),
    ],
    "future_market_concentration": [(MONDAY, "M", 6, 20.0, 0.0, 0.95, None)],
    "option_near_duplicates": [(1, 3, MONDAY, ["state_code", "trader_name"])],
    "firm_parent_history": [
        ("CME", "7", MONTH_ENDS[0], MONTH_ENDS[2], "Acme", 2),
        ("CME", "7", MONTH_ENDS[2], MONTH_ENDS[4], "Legal", 1),
        ("CME", "7", MONTH_ENDS[4], None, "Acme", 1),
    ],
    "instance_lookup": [
        *(
            (term, "i-1", field, matched_by, value)
            for term, matched_by in (("i-1", "id"), ("web", "name"))
            for field, value in (
                ("InstanceId", "i-1"),
                ("InstanceType", "small"),
                ("Name", "web"),
            )
        ),
        ("second", None, None, "none", None),
    ],
    "tag_key_catalog": [
        ("instance", "Name", 1, 2, 1.0, 3, True),
        ("instance", "name", 2, 1, 0.5, 0, True),
        ("job", "host", 1, 1, 0.5, 1, False),
    ],
}


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory) -> str:
    tables = (
        filings() | make_position_tables() | make_platform_tables() | make_firm_tables()
    )
    return write_tables(tmp_path_factory.mktemp("examples"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, examples, name):
    assert_same_rows(collect_sorted_rows(JOBS[name](spark, examples)), EXPECTED[name])


def test_field_profile_counts_populated_and_truncated_values(spark, examples):
    profile = {
        row[2]: row
        for row in collect_sorted_rows(JOBS["filing_field_profile"](spark, examples))
    }
    assert len(profile) == 278
    assert profile["notlamtleg1"] == ("IR", 37, "notlamtleg1", 11, 10, 2, 0)
    assert profile["notlccyleg1"] == ("IR", 39, "notlccyleg1", 11, 11, 4, 11)
    assert profile["recordid"] == ("IR", 1, "recordid", 11, 0, None, 0)
