"""DuckDB reference queries for validating the built-in jobs independently of Spark.

Each job's query is in ``sql/<job>.sql`` next to its code. It references the data directory's
tables by name and may use the shared views in this package's top-level ``sql`` directory.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def sql_definitions() -> dict[str, str]:
    """Return the available reference queries by job name, with shared views inlined as CTEs."""
    views = {
        path.stem: path.read_text("utf-8")
        for path in sorted(_PACKAGE_DIR.glob("sql/*.sql"))
    }
    return {
        path.stem: _prepend_ctes(path.read_text("utf-8"), views)
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def _prepend_ctes(query: str, views: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{_prepend_ctes(view_sql, views)})"
        for name, view_sql in views.items()
        if re.search(rf"\b{name}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n" if ctes else query
