"""Reference SQL statements that state some queries' results independently.

Each `sql/<query>.sql` file is one DuckDB statement over the landed tables,
registered as views under their table names. The tests run both sides and
compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("lotline.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
