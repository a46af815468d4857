"""Reference SQL queries that specify the expected output of jobs and reports, for DuckDB.

Each query lives in the ``sql`` directory of the package that computes the same result on Spark. The
queries are written for clarity, not for scale, and share no code with the library, so tests can
compare the two implementations. They read the extract tables (``raw_orders`` and so on) as views.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_specification_names() -> list[str]:
    """Return the sorted names of the jobs and reports that have a reference query."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/[!_]*.sql"))


def load_specification(name: str) -> str:
    """Load the reference query for a job or report, including its shared CTEs."""
    return prepend_definitions(_read_sql(name))


def prepend_definitions(query: str) -> str:
    """Prepend the shared CTEs listed in the query's ``-- uses:`` lines."""
    names = [name for line in _USES_PATTERN.findall(query) for name in line.split(", ")]
    if not names:
        return query
    definitions = ",\n".join(_read_sql(f"_{name}").strip() for name in names)
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    (path,) = _ROOT.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
