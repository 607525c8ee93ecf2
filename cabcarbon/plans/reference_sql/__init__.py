"""Reference SQL for DuckDB over the data folder's tables, registered as views under their names.

Each ``.sql`` file states what one query returns, independently of Spark.
The files share the common table expressions of ``trips.sql`` (raw, clean and
enriched trips); :func:`reference_query` puts the two together.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def reference_query(name: str) -> str:
    """The full SQL of one query: shared trip CTEs followed by the query's own text."""
    return _read("trips.sql").rstrip() + "\n" + _read(f"{name}.sql")


def reference_queries() -> dict[str, str]:
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != "trips.sql"
    )
    return {name: reference_query(name) for name in names}
