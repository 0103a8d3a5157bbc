"""Reference SQL statements for validating query results with DuckDB.

Statements read the input tables through views of the same name. A statement named after a query
reproduces its full result; the others cover only the part that can be expressed in SQL.
"""

from importlib.resources import files

_SQL_DIR = files("waferline.queries") / "sql"
_SHARED_VIEWS = "shared_views"


def list_statement_names() -> list[str]:
    """Return the names accepted by ``load_statement``."""
    names = {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}
    return sorted(names - {_SHARED_VIEWS})


def load_statement(name: str) -> str:
    """Load the named SQL statement, including the shared view definitions."""
    return with_shared_views(_read_sql(name))


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a query."""
    return f"{_read_sql(_SHARED_VIEWS)}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()
