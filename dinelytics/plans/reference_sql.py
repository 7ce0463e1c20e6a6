"""DuckDB SQL that states what a query returns, used to check the Spark jobs.

Each query's SQL lives in ``sql/<query>.sql`` beside this module.  The shared
``sql/silver.sql`` holds the common table expressions (bronze, the silver
tables); a query may embed another file as ``{name}``, such as the restaurants'
states by date in ``sql/states.sql``.  The SQL runs
over the data folder's tables registered as views under their own names.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    return resources.files("dinelytics.plans").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    text = "\n".join(line for line in _read(name).splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: _body(m.group(1)), text)


def reference_query(name: str) -> str:
    """The complete DuckDB query for ``name``: the shared CTEs, then its body."""
    return "WITH " + _body("silver").strip() + "\n" + _body(name)


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by query name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files("dinelytics.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and p.name not in ("silver.sql", "states.sql")
    )
    return {n: reference_query(n) for n in names}
