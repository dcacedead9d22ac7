"""DuckDB reference queries that define the expected job outputs independently of Spark."""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


def find_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def load_portable_sql(name: str) -> str:
    """Load a query over the input tables, recursively expanding ``{{other}}`` placeholders into subqueries."""
    template = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_portable_sql(match[1])})", template
    )
