"""Reference SQL definitions of the query results.

The `.sql` files next to the code specify what each query computes and are not tuned for scale.
They run in DuckDB over views named after the tables, and the tests compare the Spark jobs
against their results.

A first line such as "-- uses: order_facts, zip_centroids" includes other definitions as CTEs.
A "${order_facts}" placeholder instead inlines one as a subquery, where its table references
resolve against the enclosing file's CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

from marketlens.sources.schemas import MODEL_TABLES

USES_PATTERN = re.compile(r"\A-- uses: (.+)")
PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)}")


def find_definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_sql_definition(name: str) -> str:
    """Render a definition as a self-contained SQL statement, with its dependencies as CTEs."""
    files = find_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            _declared_columns()
            if cte_name == "declared_columns"
            else files[cte_name].read_text(encoding="utf-8")
        )
        if uses_match := USES_PATTERN.match(sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            PLACEHOLDER_PATTERN.sub(
                lambda match: f"({render_sql_definition(match[1])})", sql
            ),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _declared_columns() -> str:
    """Build a query that returns one row of schema metadata per CSV column."""
    rows = ",\n".join(
        f"('{table.name}', {len(table.csv_fields)}, {position}, '{column.name}', '{column.data_type.simpleString()}', "
        f"{column.max_length or 'NULL'}, {column.name in table.primary_key}, {column.name in table.required}, "
        f"nullif('{table.foreign_keys.get(column.name, '')}', ''))"
        for table in MODEL_TABLES
        for position, column in enumerate(table.csv_fields, start=1)
    )
    columns = "table_name, field_count, position, column_name, data_type, max_length, in_key, required, parent"
    return f"SELECT * FROM (VALUES {rows}) AS declared ({columns})\n"
