"""Loader for the DuckDB statements that define each plan's expected output."""

import re
from pathlib import Path


def render_sql(name: str) -> str:
    """Load NAME.sql, recursively expanding each {{other}} placeholder to that statement as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_sql(match[1])})",
        path.read_text("utf-8"),
    )
