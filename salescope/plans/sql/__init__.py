"""Reference SQL of the batch jobs, one DuckDB statement per file.

Each file states what the job of the same name returns for its default
parameters, over the tables registered as views under their own names.  The
test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
