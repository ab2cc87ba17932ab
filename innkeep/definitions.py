"""Reference SQL for the queries, in the DuckDB dialect.

Each file is named after its query and lives in a `sql` directory next to it. The SQL favours
clarity over speed: it documents the expected results, and the tests compare the Spark jobs to it.
A file that starts with `-- uses: a, b` can select from those other files as if they were tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definitions() -> dict[str, str]:
    """Return all SQL statements by name, with their dependencies inlined as CTEs."""
    raw_sql = {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def resolve_sql(name: str) -> str:
        header, _, body = raw_sql[name].partition("\n")
        if not header.startswith(_USES_DIRECTIVE):
            return raw_sql[name]
        dependencies = [
            dep.strip() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")
        ]
        ctes = ",\n".join(f"{dep} AS (\n{resolve_sql(dep)})" for dep in dependencies)
        return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"

    return {name: resolve_sql(name) for name in raw_sql}
