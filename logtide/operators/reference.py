"""Reference SQL for reports, kept beside their code as ``.sql`` files.

Each file states in plain SQL (DuckDB dialect, over the delivered tables
registered under their names) what a report returns. A file may include
another by writing its name in braces, e.g. ``{cdn_search_rows}``. Tests
run the SQL with DuckDB and compare it with the Spark job's result.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    """Names of the reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)
