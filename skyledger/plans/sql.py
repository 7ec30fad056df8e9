"""Load the SQL for built-in queries, to run in DuckDB with the input tables registered as views."""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses: "


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL equivalent. Estimates, samples and open-ended models do not."""
    return name in _files()


def load_sql(name: str) -> str:
    """Load ``NAME.sql``, adding the dependencies listed after "-- uses:" on its first line as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_PREFIX).split(", ")
            ):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
