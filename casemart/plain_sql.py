"""Reference implementations of the jobs in plain SQL.

Each job's query is in ``sql/NAME.sql`` next to its code, uses the DuckDB dialect, and refers to the
input tables by name. It is written for clarity rather than speed: it documents the expected result,
and the tests compare the Spark job against it. The files in the package's top-level ``sql`` folder
define common table expressions (CTEs) shared by many queries.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sql"


def load_statements(folder: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load a self-contained SQL statement for every job under ``folder``, keyed by job name."""
    paths = sorted(
        path for path in folder.rglob("*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _inline_shared_ctes(path) for path in paths}


def _inline_shared_ctes(path: Path) -> str:
    query = path.read_text(encoding="utf-8")
    ctes = [
        f"{cte_path.stem} AS ({_inline_shared_ctes(cte_path)})"
        for cte_path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
        if re.search(rf"\b{cte_path.stem}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({query})" if ctes else query
