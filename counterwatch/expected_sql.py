"""DuckDB SQL that states what a job returns, one ``.sql`` file per job beside
the operators that compute it. Used by the tests to check each Spark job
against an independent formulation over the same input tables (each table
registered as a view under its own name)."""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "operators"


def load() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
