"""Reference SQL for the named queries, in DuckDB's dialect.

Each statement lives in a ``sql`` directory next to the query's code. The statements implement the
business rules literally, without the Spark plans' optimizations, and the tests compare the two.

A file declares its dependencies with a ``-- uses: first, second`` line. It can also call the
macros in ``functions/sql``, which refer to their arguments as ``$1`` and ``$2``.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _ROOT.glob("*/sql/*.sql")}
_MACRO_NAMES_REGEX = "|".join(path.stem for path in _ROOT.glob("functions/sql/*.sql"))

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(
    rf"\b({_MACRO_NAMES_REGEX})\(((?:[^()]|\([^()]*\))*)\)"
)


def exists(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Render the named statement over a dataset's tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, _MACRO_CALL_PATTERN.sub(_expand_macro, sql))

    collect_ctes(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda match: arguments[int(match[1]) - 1],
        _SQL_FILES[call[1]].read_text(),
    )
