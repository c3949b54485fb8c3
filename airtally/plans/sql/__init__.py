"""Reference implementations of the exact reports in plain DuckDB SQL.

The queries favor clarity over performance and share no code with the reports. They expect the
dataset's tables to be registered as views. The tests compare each report with its reference query.
"""

from importlib.resources import files

_SHARED_CTES_FILE = "shared_tables"


def names() -> list[str]:
    """Return the names of the reports that have a reference query."""
    sql_files = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {file_name.removesuffix(".sql") for file_name in sql_files}
        - {_SHARED_CTES_FILE}
    )


def build_statement(report_name: str) -> str:
    """Build the complete SQL statement for a report."""
    return with_shared_ctes(_read_sql(report_name))


def with_shared_ctes(query: str) -> str:
    """Prefix ``query`` with the shared CTEs, including the parsed events and province lookup."""
    return f"{_read_sql(_SHARED_CTES_FILE)}SELECT * FROM (\n{query}\n)"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
