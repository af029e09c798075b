"""Small edge-case input tables with nulls, ties, duplicates and extreme values.

All data is synthetic, including the deliberately malformed lines.
"""

from datetime import date, datetime
from decimal import Decimal
from random import Random

from tallyhouse.plans.quality.product_rules import ALLOWED_CODES, MANDATORY_COLUMNS
from tests.deliveries import Deliveries, make_swap_line

INGEST_ROLE = "arn:example:iam::000000000000:role/ingest"
DATE_RULE = "TO_DATE(source_column, 'YYYY-MM-DD')"

CUSTOMER_MAPPINGS = [
    (
        1,
        "customer_master",
        "acct_ref",
        "customer_id",
        None,
        None,
        "TRIM(source_column)",
        True,
    ),
    (2, "customer_master", "full_nm", "customer_name", None, None, None, True),
    (
        3,
        "customer_master",
        "full_nm",
        "customer_name",
        None,
        None,
        "UPPER(source_column)",
        True,
    ),
    (4, "customer_master", "born_on", "birth_date", None, "date", DATE_RULE, True),
    (5, "customer_master", "cntry", "country_code", None, None, None, None),
    (
        6,
        "customer_master",
        "credit_lim",
        "credit_limit",
        None,
        "decimal(12,2)",
        None,
        True,
    ),
    (
        7,
        "customer_master",
        "limit",
        "credit_limit",
        None,
        None,
        "ROUND(source_column",
        True,
    ),
    (8, "Customer_Master", "other", "customer_id", None, None, None, True),
]

VALID_PRODUCT = {
    "submitter_id": "X1",
    "file_date": date(2024, 3, 5),
    **dict.fromkeys(MANDATORY_COLUMNS, "x"),
    **{name: date(2024, 3, 4) for name in MANDATORY_COLUMNS if name.endswith("_date")},
    **dict.fromkeys(["contract_multiplier", "unit_of_measure_quantity"], Decimal(0)),
    **dict.fromkeys(["tick_increment", "minimum_tick_value"], Decimal(-1)),
    **{name: codes[-1] for name, codes in ALLOWED_CODES.items()},
}

_EDGE_CASE_STRINGS = [None, "", " ", "a", "A", "a ", "é", "É", "￮", "\U0001f600"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    random, files = Random(seed), Deliveries()
    for add_files in (
        _add_filings,
        _add_order_files,
        _add_customer_files,
        _add_other_objects,
    ):
        add_files(files, random)
    return {
        **_generate_margin_tables(random),
        **_generate_archive_tables(random),
        **_generate_platform_tables(random),
        "product_stage": _generate_product_records(random),
        "column_mappings": CUSTOMER_MAPPINGS,
        "landing_files": files.arrivals,
        "filing_lines": [*files.lines, (-1, 2, make_swap_line())],
        "feed_lines": [*files.lines, (-1, 2, "1,1,2024-01-01,1")],
    }


def _generate_random_rows(random: Random, count: int, **choices) -> list[dict]:
    return [
        {name: random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _generate_margin_tables(random: Random) -> dict[str, list]:
    # Three business month-ends (the last is a Friday), then the following Sunday and a Tuesday.
    dates = [date(2023, 12, 29), date(2024, 2, 29), date(2024, 3, 29)]
    dates += [date(2024, 3, 31), date(2024, 3, 12)]
    clearing_houses = ["CME", "CME", "CME", "LCHLTD", "ICEU", "cme", None]
    firm_ids = [None, *"123456789"]
    amounts = [
        "-0.50",
        "-10.00",
        "-10.00",
        "-1234567.49",
        "0",
        "25.00",
        "-9999999999999999.99",
    ]
    accounts = _generate_random_rows(
        random,
        600,
        reportingdate=dates,
        clearingorganizationid=clearing_houses,
        marketsegment=["FuturesOptions", "IRS", "CDS", "FX", "irs", None],
        clearingfirmid=[*firm_ids, "unlisted"],
        firmname=[
            *_EDGE_CASE_STRINGS,
            "Alder Bank",
            " alder bnk ",
            "Alder Banque",
            "Børk & Co",
            "Bork&Co",
        ],
        clearingfundsegregationtype=["Customer", "C", "customer", "House", None],
        totalmarginamount=[None, *map(Decimal, amounts)],
    )
    accounts += [
        (date(2024, 4, 30), "CME", "IRS", "1", "Only house", "H", Decimal(-7)),
        (date(2024, 5, 31), "CME", "IRS", "1", "No futures", "C", Decimal(-7)),
        (date(2024, 6, 3), "CME", "IRS", "1", "No amount", "C", None),
        (date(2024, 6, 4), "CME", "CDS", "1", "Owed", "C", Decimal(3)),
    ]
    firms = _generate_random_rows(
        random,
        120,
        ref_date=[date(2023, 11, 30), *dates[:3], dates[-1]],
        clearingorganizationid=clearing_houses,
        clearingfirmid=firm_ids,
        firmparentname=_EDGE_CASE_STRINGS,
        firmleiname=[None, " ", "Alder Bank", "Alder Bang", "Børk & Co.", "ab"],
    )
    return {"margin_accounts": accounts, "firm_reference": firms}


def _generate_archive_tables(random: Random) -> dict[str, list]:
    dates = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    common_choices = {
        "report_date": dates,
        "account_code": [None, "A", "a", "B"],
        "contract_market_code": [None, "M", "M", "M"],
        "futures_expiration_date": [None, date(2025, 3, 1), date(2025, 3, 1)],
        "owner_id": _EDGE_CASE_STRINGS,
    }
    options = _generate_random_rows(
        random,
        40,
        **common_choices,
        reporting_firm_id=[None, 1, 2, 3, 4, 5],
        long_qty=[None, 0, 5, 2**31 - 1],
        short_qty=[None, 1, -(2**31)],
        delta_factor=[None, Decimal("-0.25"), Decimal("1000000.01")],
    )
    futures = _generate_random_rows(
        random,
        90,
        **common_choices,
        reporting_firm_id=[None, None, "1", "01"],
        long_qty=[None, 0.0, -0.0, 2.5, 7.0],
        short_qty=[None, 0.0, -1.0],
    )

    def sample_with_duplicates(rows: list[dict]) -> list[dict]:
        name_variants = _generate_random_rows(
            random,
            300,
            trader_name=_EDGE_CASE_STRINGS[:5],
            trader_suffix=[None, None, "a"],
        )
        ids = random.sample(range(-50, 1000), len(name_variants))
        return [
            {**random.choice(rows), **variant, "id": ids.pop()}
            for variant in name_variants
        ]

    return {
        "option_archive": sample_with_duplicates(options),
        "future_archive": sample_with_duplicates(futures),
    }


def _generate_product_records(random: Random) -> list[dict]:
    overrides_by_audit_id = {
        1: [{}, {"option_type": None}],
        2: [
            {},
            {"option_type": ""},
            {"spot_period": "y", "status": "01"},
            {"spot_period": "Y "},
        ],
        3: [
            {},
            {"currency": "  ", "tick_increment": None},
            {"status": ""},
            {"report_id": None},
        ],
        4: [
            {"uic": None},
            {"uic": "", "submitter_id": "x1", "file_date": date(2024, 4, 1)},
        ],
    }
    return [
        {
            **VALID_PRODUCT,
            "audit_id": audit_id,
            "report_id": random.choice("ab"),
            **override,
        }
        for audit_id, overrides in overrides_by_audit_id.items()
        for override in overrides * 3
    ]


def _add_filings(files: Deliveries, random: Random) -> None:
    def generate_lines(count: int, layout: int = 278) -> list[str]:
        choices = {
            "uti": ["", "U1", " u1 ", "U2", "U3", "U" * 60],
            "prioruti": ["", "", "U2", "U9"],
            "cp1": ["", "P1", "p1 ", '"P|""2"""'],
            "notlamtleg1": ["", "1", "1.0", "-2.5", "999999999999999999.9999999999"],
            "notlccyleg1": ["", "USD", "USDX", "usd"],
            "cld": ["", "Y", "Yes", "N"],
            "rptdt": ["2024-11-25", "2024-11-26"],
            "fltrtdaycntconvleg2": ["", "ACT/360"],
        }
        if layout > 216:
            choices |= {"upi": ["", "Q", "Q" * 13], "dsbrefrttrmval": ["", "3", "03"]}
            choices |= {"dsbshrtnm": ["", '""', "\U0001f600" * 40]}
        return [
            make_swap_line(layout, **row)
            for row in _generate_random_rows(random, count, **choices)
        ]

    malformed_lines = [
        make_swap_line(recordid="9223372036854775808", numofaccrdays="2147483648"),
        make_swap_line(rptdt="2023-02-29", exects="2024-01-01 24:00:00", valuamt="1e3"),
        make_swap_line(
            rptdt="2024-1-1", exects="2024-01-01T10:00:00", valuamt=" 1", delta=".5"
        ),
        make_swap_line(valuamt="1.12345678901", recordid="+1"),
        *("", make_swap_line(275), make_swap_line() + "|"),
    ]
    related_swap_lines = [
        make_swap_line(
            uti="C1", prioruti="C2", cp1="P3", cp2="P4", recordid="-9223372036854775808"
        ),
        make_swap_line(
            uti="C2", prioruti="c1", cp1="p4", cp2="P5", exects="2024-02-29 23:59:59"
        ),
        make_swap_line(
            uti="C3", prioruti="C1", cp1="P6", cp2="P6", numofaccrdays="007"
        ),
        make_swap_line(uti="C4", prioruti="C4", cp1=" ", cp2="P7"),
        make_swap_line(uti="D1", prioruti="GONE"),
        make_swap_line(uti="D2", prioruti="D1"),
        make_swap_line(uti="D3"),
    ]
    files.filing("IR_A_20241125", *generate_lines(30), hour=5)
    files.filing("ir_a_20241125", *generate_lines(30, 275), layout=275, hour=5)
    files.filing("IR_A_20241125", *generate_lines(9), hour=1)
    files.filing("IR_A_20241126", *generate_lines(20, 216), layout=216, hour=48)
    files.filing("IR_A_20241128", *generate_lines(5))
    files.filing("IR_A_20241128")
    files.filing(
        "IR_A_20241202", *generate_lines(9), *malformed_lines, *related_swap_lines
    )
    files.filing("IR_B b.é_20241125", *generate_lines(20))
    files.filing("CO__20241130", *generate_lines(5))
    files.filing("FX_{errors}_20241125", *malformed_lines)
    files.filing("XX_A_20241125", *generate_lines(2))
    files.filing("IR_A_20240230", *generate_lines(2))
    files.filing("IR_A_2024112", *generate_lines(2))
    files.filing("IR_A_20241127", *generate_lines(2), layout=277)
    files.add("filings/old SDROS_IR_A_202411299.zip.Zip", None, *generate_lines(2))
    files.add("filings/SDROS_IR_A_20241202.zip")
    files.add("filings/SDROS_IR_A_20241202/")
    files.add("Filings/SDROS_IR_A_20241202.zip", make_swap_line(), make_swap_line())


def _add_order_files(files: Deliveries, _: Random) -> None:
    files.orders(
        "1,7,2024-01-01,10", '"2",,"",', ",7,2024-01-01,1", ",,,", "-3,1,,-0.5", hour=3
    )
    files.orders("1,7,2024-01-01,10.00", "2,8,,99999999.99", "4,1,,", hour=3)
    files.orders("1,1,2020-01-01,1", "5,1,2020-01-01,1", hour=0)
    files.orders("4,2,2024-01-01,2", "6,1,,", "06,2,,")
    files.orders(
        "5,1,2020-01-01,1.0", "7,1,,", "", "1,2,3", "x,y,,", "8, 1,,", "9,1,2024-02-30,"
    )
    files.orders(
        "10,1,,1.005", "11,1,,123456789", '12,1,,"1,5"', "9223372036854775808,,,"
    )
    files.orders()
    files.add("orders/nothing.csv")
    files.add("orders/headless.csv", None, "13,1,,")


def _add_customer_files(files: Deliveries, _: Random) -> None:
    files.add(
        "customer_master/a.csv",
        'credit_lim,"acct_ref",full_nm,,born_on,full_nm,Cntry',
        '1000000, c1 ,"Doe, ""J"" é",,2000-02-29,second,DE',
        *(
            "0,c1,,,,,",
            "1000000.01,c2,,,,,",
            "-1, ,,,1999-02-29,,",
            "1.234,,,, ,,",
            "",
            "1,c3",
        ),
    )
    files.add(
        "customer_master/b.json",
        '{"acct_ref": "c4", "full_nm": "\\u00e9\\"", "born_on": null}',
        ' {"credit_lim": "5", "acct_ref": "", "": "x", "extra": null} ',
        *(
            "{}",
            '{"acct_ref": 5}',
            '{"lost": "c5"',
            '["c6"]',
            '{"acct_ref": "c7"} x',
            "",
            "null",
        ),
    )
    files.add("customer_master/c.JSON", '{"acct_ref": "c8"}', '{"acct_ref": "c9"}')
    files.add("customer_master/d.csv", "ACCT_REF,full_nm,born_on,credit_lim", "c1,,,")
    files.add("customer_master/e.csv", None, "c1,,,")
    files.add("customer_master/f.json")


def _add_other_objects(files: Deliveries, random: Random) -> None:
    keys = ["inbound/a.pgp", "inbound/x/a.pgp.pgp", "inbound/.pgp", "inbound/b.PGP"]
    for key in [*keys, "inbound/c.pgp/", "inbound.pgp"] * 4:
        bucket = random.choice(["secure-drop", "secure-drop", "other"])
        files.add(
            key, hour=random.randrange(2), bucket=bucket, size=random.choice([0, 1, 2])
        )


def _generate_platform_tables(random: Random) -> dict[str, list]:
    def sample_nullable_array(rows: list) -> list | None:
        return random.choice(
            [None, [], *(random.choices([None, *rows], k=k) for k in (2, 4, 6))]
        )

    locations = [
        None,
        "",
        "s3://",
        "s3://b",
        "s3://b/",
        "s3://b/k",
        "s3://b/x/y.py",
        " s3://b/k",
    ]
    tag_sets = [
        *(None, {}, {"env": "a", "Env": None}, {"a.b": "", "host": None}),
        *(
            {"host": " r1,, web ,r2"},
            {"host": "r3,r4,r5,gone", "é x": 'say "hi",\nbye'},
        ),
    ]
    jobs = _generate_random_rows(
        random,
        60,
        role_arn=[
            None,
            "",
            INGEST_ROLE,
            INGEST_ROLE,
            "role/etl/ingest",
            "role/ops:backup",
        ],
        job_command=[None, *({"script_location": location} for location in locations)],
        engine_version=[
            None,
            "",
            " 2.9 ",
            "3",
            "10.0",
            "2.0.1",
            "2.",
            "002",
            "2." + "9" * 20,
        ],
        execution_property=[None, {}, {"enable_auto_scaling": True}],
        tags=tag_sets,
    )
    job_names = [
        f"{random.choice(['my-datalake', 'DataLake'])}-{i}" for i in range(len(jobs))
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 1, 999999),
    ]
    runs = _generate_random_rows(
        random,
        400,
        job_name=[*job_names[:40], "removed"],
        run_state=["SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "failed", None],
        started_on=[*timestamps, datetime(2024, 10, 1)],
        completed_on=[*timestamps, datetime(2024, 10, 2)],
        error_message=[None, "", "\nlate", 'first "line"\r\nsecond, line'],
    )
    keys = ["pii", "pii", "PII", "Name", "retention", None]
    values = [None, " ", "No", " no", "7y"]
    tags = _generate_random_rows(
        random, 60, tag_key=keys, tag_value=[*values, "web", "r1"]
    )
    ip_ranges = _generate_random_rows(
        random, 6, cidr=["203.0.113.0/32", "203.0.113.0/24"], description=[None, "d"]
    )
    ip_range_lists = [sample_nullable_array(ip_ranges) for _ in range(8)]
    rules = _generate_random_rows(
        random,
        9,
        protocol=[None, "tcp"],
        from_port=[None, 22],
        ip_ranges=ip_range_lists,
    )
    resources = _generate_random_rows(
        random,
        200,
        kind=[
            "instance",
            "instance",
            "bucket",
            "bucket",
            "security_group",
            "cluster",
            "Bucket",
        ],
        tags=[sample_nullable_array(tags) for _ in range(100)],
        permissions=[sample_nullable_array(rules) for _ in range(10)],
        instance_info=[
            None,
            {"public_ip": "", "placement": {"availability_zone": "z"}},
        ],
        cluster_info=[None, {"db_name": "a, b"}, {"endpoint": {"port": 1}}],
    )
    return {
        "etl_jobs": [
            {**job, "job_name": name} for job, name in zip(jobs, job_names, strict=True)
        ],
        "job_runs": [{**run, "run_id": i} for i, run in enumerate(runs)],
        "cloud_resources": [
            {**resource, "resource_id": f"r{i}"} for i, resource in enumerate(resources)
        ],
    }
