"""Reference SQL queries for the analyses, in the DuckDB dialect.

Each ``<name>.sql`` file sits next to the Spark code it describes and favours a straightforward formulation
over a scalable one, so it serves as an independent check. A ``-- uses: a, b`` directive includes other
queries as CTEs with those names.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_names() -> set[str]:
    """Return the names of all reference queries in the package."""
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load a query with its dependencies as CTEs. The query expects views named after the snapshot tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        path = next(_PACKAGE_DIR.rglob(f"{cte_name}.sql"), None)
        if path is None:
            raise KeyError(f"there is no SQL statement named {cte_name!r}")
        sql = path.read_text(encoding="utf-8")
        for dependencies in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
