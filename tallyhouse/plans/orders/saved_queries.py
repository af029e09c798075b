"""Named SQL queries stored in a catalog table so that they can change without a release.

Saved SQL runs with the session's full privileges, so protect the catalog as you would source code.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from http import HTTPStatus

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merge import upsert
from tallyhouse.sources.scratch import checkpoint_preserving_order
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import create_local_df

CATALOG = "saved_queries"
CATALOG_SCHEMA = "query_name string, sql_text string"

# Default queries used to seed a new catalog.
STANDARD_QUERIES = {
    "monthly_order_totals": """
        SELECT trunc(CAST(o_orderdate AS date), 'month') AS month_start,
               o_orderstatus,
               count(*) AS order_count,
               count(DISTINCT o_custkey) AS customers,
               sum(o_totalprice) AS total_price
        FROM orders
        GROUP BY ALL
    """,
    "orders_by_priority": """
        SELECT o_orderpriority, count(*) AS order_count, sum(o_totalprice) AS total_price
        FROM orders
        GROUP BY ALL
    """,
}

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
# Matches everything up to the next semicolon outside comments and quotes.
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


class SavedQueryError(Exception):
    """Raised when no query name is given, the query is not found, or execution fails."""


@dataclass(frozen=True)
class QueryResult:
    """The status of a saved query and the result set of its last statement, if any."""

    status: HTTPStatus
    message: str
    rows: DataFrame | None = None

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the result set, or one row of `status` and `message`. Raise with both on failure."""
        if self.status != HTTPStatus.OK:
            raise SavedQueryError(f"{self.status.value}: {self.message}")
        if self.rows is not None:
            return self.rows
        return create_local_df(
            spark, [(self.status.value, self.message)], "status int, message string"
        )


def save_queries(store: TableStore, queries: Mapping[str, str]) -> None:
    """Upsert queries into the catalog by name."""
    entries = create_local_df(store.spark, queries.items(), CATALOG_SCHEMA)
    with store.commit() as commit:
        catalog = store.read(CATALOG, CATALOG_SCHEMA)
        commit.replace(CATALOG, upsert(catalog, entries, ["query_name"]))


def run_saved_query(store: TableStore, query_name: str | None) -> QueryResult:
    """Run the named script, statement by statement, against the session's tables and views.

    The result is checkpointed to the shared folder, so data-dependent errors are also reported as
    status 500 rather than raised later when the rows are read.
    """
    if not query_name:
        return QueryResult(HTTPStatus.BAD_REQUEST, "No query name was given.")
    catalog = store.read(CATALOG, CATALOG_SCHEMA)
    entry = catalog.filter(
        (F.col("query_name") == query_name) & F.isnotnull("sql_text")
    ).first()
    if entry is None:
        return QueryResult(
            HTTPStatus.NOT_FOUND, f"There is no saved query {query_name!r}."
        )
    try:
        rows = None
        for statement in _split_statements(entry.sql_text):
            if rows is not None:
                # Commands run eagerly but queries are lazy, so force execution with a noop write.
                rows.toDF(*map(str, range(len(rows.columns)))).write.save(
                    None, "noop", "append"
                )
            result = store.spark.sql(statement)
            rows = result if result.columns else None
        if rows is None:
            return QueryResult(
                HTTPStatus.OK, "The query succeeded and returns no rows."
            )
        return QueryResult(
            HTTPStatus.OK, "The query succeeded.", checkpoint_preserving_order(rows)
        )
    except (PySparkException, Py4JJavaError) as error:
        return QueryResult(
            HTTPStatus.INTERNAL_SERVER_ERROR, f"The query failed: {error}"
        )


def _split_statements(script: str) -> list[str]:
    statements = _STATEMENT_PATTERN.findall(script)
    return [
        stmt
        for stmt in statements
        if re.sub(_COMMENT_PATTERN, "", stmt, flags=re.DOTALL).strip()
    ]
