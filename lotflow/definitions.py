"""Reference implementations of the queries in DuckDB SQL.

Each `queries` module has a sibling `sql` directory with one file per result. The statements favor
readability over performance, and the tests validate the Spark jobs against them. A statement can
reference another by its file name.
"""

import re
from functools import cache
from pathlib import Path

# Results that require HTML parsing and cannot be expressed in SQL. Callers must register them as
# tables before running a statement that depends on them.
HTML_PARSED_RESULTS = frozenset({"extract_document_links", "extract_listing_fields"})


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        dependencies += [*_resolve_dependencies(_load_statements().get(name, "")), name]
    return list(dict.fromkeys(dependencies))


def expand_dependencies(statement: str) -> str:
    """Prepend the definitions that `statement` depends on as CTEs."""
    cte_names = [
        name for name in _resolve_dependencies(statement) if name in _load_statements()
    ]
    if not cte_names:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{_load_statements()[name]})" for name in cte_names)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def build_sql(name: str) -> str:
    """Build the full SQL statement for the result `name`, including its dependencies."""
    return expand_dependencies(_load_statements()[name])


def has_sql_definition(name: str, given: frozenset[str] = frozenset()) -> bool:
    """Check whether `name` is defined in SQL using only stored tables and `given` parsed results."""
    missing = HTML_PARSED_RESULTS - given
    return name in _load_statements() and missing.isdisjoint(
        _resolve_dependencies(_load_statements()[name])
    )
