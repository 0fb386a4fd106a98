"""Load the equivalent SQL query for jobs that provide one."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query in ``<job name>.sql`` next to the job's module, or None if there is no such file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
