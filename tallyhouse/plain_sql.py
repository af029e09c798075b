"""Load the DuckDB reference queries from the `.sql` files next to the jobs.

The queries are written for clarity rather than scale, and the tests compare each job with the file
of the same name. A `-- uses: reportable` directive makes that file's result available as a view.
"""

import re
from pathlib import Path

from tallyhouse.plans.filings.layout import SWAP_FIELD_METADATA_SQL

STATEMENTS = {
    "swap_fields": SWAP_FIELD_METADATA_SQL,
    **{
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    },
}


def get_sql_statement(name: str) -> str:
    """Return the statement in `<name>.sql`, ready to run against views of the input tables."""
    return with_view_dependencies(STATEMENTS[name])


def with_view_dependencies(statement: str) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{STATEMENTS[name]})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = re.findall(r"^-- uses: (\w+)$", statement, re.MULTILINE)
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(STATEMENTS[name]), name]
    )
    return list(dict.fromkeys(ordered_deps))
