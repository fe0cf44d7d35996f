"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

``model_tables.sql`` computes, from the raw export tables ``receipt_docs``,
``user_docs`` and ``brand_docs``, the line checks, cleaned rows, current
receipt states and the fact and user tables as common table expressions.
Each ``<job>.sql`` beside it continues that statement with the job's own
final query.  Jobs built on cleaned brand names have no entry: their cleaning
needs Unicode NFKD, which DuckDB does not provide.
"""

from __future__ import annotations

from importlib import resources

MODEL_TABLES = "model_tables.sql"


def reference_sql() -> dict[str, str]:
    """Job name to its complete reference SQL statement."""
    files = {entry.name: entry.read_text()
             for entry in resources.files(__package__).iterdir() if entry.name.endswith(".sql")}
    prefix = files.pop(MODEL_TABLES)
    return {name[:-4]: prefix.rstrip() + "\n" + body for name, body in sorted(files.items())}
