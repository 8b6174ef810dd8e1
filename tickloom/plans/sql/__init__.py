"""Reference DuckDB SQL that defines the expected results of the built-in queries.

``<query>.sql`` is the reference for the exact query of the same name. ``steps/`` contains shared
CTEs and the exact baselines used to validate estimates and model fits. A first-line header such
as ``-- uses: closes`` prepends that step and its dependencies to the statement as CTEs. Input
tables must be registered under their own names.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def list_exact_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = [file.name for file in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(query_name: str) -> str:
    """Load the reference SQL for an exact query, including the CTEs it depends on."""
    return _prepend_ctes(_read(f"{query_name}.sql"))


def step(name: str) -> str:
    """Load a step as a standalone statement, including the CTEs it depends on."""
    return _prepend_ctes(_read(f"steps/{name}.sql"))


def _prepend_ctes(sql: str) -> str:
    ctes: dict[str, str] = {}
    _collect_ctes(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    header = sql.partition("\n")[0]
    if header.startswith(_USES_PREFIX):
        for name in header.removeprefix(_USES_PREFIX).replace(",", " ").split():
            body = _read(f"steps/{name}.sql")
            _collect_ctes(body, ctes)
            ctes.setdefault(name, body)


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8").strip()
