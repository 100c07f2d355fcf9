"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check results in tests.

Each statement is a file ``sql/<name>.sql`` in the package of the corresponding query, and reads a
data directory's tables as views. The directive ``-- with: a, b as c`` prepends the files ``a`` and ``b``
as common table expressions (CTEs). The first definition of an alias takes precedence, so a statement
can override the input of a shared CTE.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def statement(name: str) -> str:
    """Return the named SQL statement, including the CTEs it depends on."""
    ctes: dict[str, str] = {}
    _add_step(name, "result", ctes)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def _add_step(name: str, alias: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    body = path.read_text(encoding="utf-8")
    for directive in re.findall(r"^-- with: (.+)$", body, re.MULTILINE):
        for dependency in directive.split(", "):
            file_name, _, dependency_alias = dependency.partition(" as ")
            _add_step(file_name, dependency_alias or file_name, ctes)
    ctes[alias] = body
