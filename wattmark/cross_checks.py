"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each statement is a file in the `sql` folder next to its query's code, and favors clarity and exact
decimals over scalability. A `-- uses: a, b = c` directive exposes the files `a` and `c` as the CTEs
`a` and `b`. The first binding of a name applies to the whole query, so a statement can reuse
another while overriding its inputs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named statement with dependencies expanded. Input tables must exist as views."""
    return expand_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_dependencies(sql: str) -> str:
    """Prepend the transitive `-- uses:` dependencies of `sql` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for binding in filter(None, ",".join(_USES_PATTERN.findall(text)).split(",")):
            name, _, source = (part.strip() for part in binding.partition("="))
            if name not in ctes:
                body = _find_sql_files()[source or name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
