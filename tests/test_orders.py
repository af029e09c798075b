"""Tests for the order load and saved queries. All order files are synthetic."""

from decimal import Decimal

import pytest

from tallyhouse.plans.orders import jobs, load
from tallyhouse.plans.orders.saved_queries import (
    SavedQueryError,
    run_saved_query,
    save_queries,
)
from tests.deliveries import Deliveries
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture
def files():
    builder = Deliveries()
    builder.orders("1,7,2024-01-01,10", "2,7,2024-01-01,20", "9,7,2024-01-01,90")
    builder.orders("2,7,2024-01-01,20.00", "1,,,", "3,7,2024-01-01,30", ",7,,")
    builder.orders("3,8,2024-01-01,31", "03,8,2024-01-01,31")
    return builder


def test_late_arriving_older_file_only_inserts_missing_orders(spark, store, files):
    for file_id in (2, 1):
        load.load_orders(store, *files.frames(spark, file_id))
    orders_df = load.ORDERS.read(store)
    assert collect_sorted_rows(orders_df, "order_id", "file_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (9, 1),
    ]
    assert collect_sorted_rows(store.read(load.MERGE_LOG))[0] == (
        1,
        "merged",
        3,
        0,
        1,
        0,
        2,
    )


def test_orders_are_read_from_csv_files(spark, tmp_path):
    files = Deliveries()
    path = tmp_path / f"unpacked/{files.orders()}.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(b'any header\r\n5,,,"1.5"\r\n')
    input_dir = write_tables(tmp_path / "data", landing_files=files.arrivals)
    orders_df = jobs.orders_upsert(spark, input_dir, str(tmp_path / "unpacked"))
    assert collect_sorted_rows(orders_df) == [(5, None, None, Decimal("1.5"))]


def test_saved_queries_return_status_codes(store):
    save_queries(
        store,
        {
            "script": """
                CREATE OR REPLACE TEMPORARY VIEW saved AS SELECT 'a;b' AS text; -- it's set; read it
                SELECT text, NULL, /* twice; */ text FROM saved;""",
            "no rows": "DROP VIEW IF EXISTS never_made",
            "misspelt": "SELEC 1",
            "failing": "SELECT raise_error('broken') FROM range(1)",
        },
    )
    names = [None, "", "Script", "script", "no rows", "misspelt", "failing"]
    responses = [run_saved_query(store, name) for name in names]
    assert [response.status for response in responses] == [
        400,
        400,
        404,
        200,
        200,
        500,
        500,
    ]
    assert tuple(responses[3].rows.first()) == ("a;b", None, "a;b")
    assert responses[4].rows is None
    assert "broken" in responses[6].message


def test_saved_query_preserves_sort_order(store):
    save_queries(store, {"countdown": "SELECT id FROM range(500000) ORDER BY id DESC"})
    ids = run_saved_query(store, "countdown").rows.toArrow()["id"].to_pylist()
    assert ids == sorted(ids, reverse=True)


def test_saved_query_uses_latest_catalog_definition(spark, small_dir, store):
    def run_query(name="monthly_order_totals"):
        return jobs.saved_query_run(spark, small_dir, name, store_dir=store.root)

    total_orders = sum(
        count for (count,) in collect_sorted_rows(run_query(), "order_count")
    )
    save_queries(store, {"monthly_order_totals": "SELECT count(*) FROM orders"})
    assert run_query().first()[0] == total_orders
    with pytest.raises(SavedQueryError, match="404"):
        run_query("unknown")


def test_script_succeeds_without_result_set_and_aborts_on_failed_statement(
    spark, store
):
    def run_script(script):
        save_queries(store, {"script": script})
        return jobs.saved_query_run(spark, "unused", "script", (), store.root)

    status_df = run_script(
        "SELECT 1, 1; CREATE OR REPLACE TEMPORARY VIEW reached AS SELECT 1"
    )
    assert collect_sorted_rows(status_df) == [
        (200, "The query succeeded and returns no rows.")
    ]
    with pytest.raises(SavedQueryError, match="(?s)500.*boom"):
        run_script(
            "SELECT 1; SELECT raise_error('boom') FROM range(1); DROP VIEW reached; SELECT 2"
        )
    assert spark.catalog.dropTempView("reached")
