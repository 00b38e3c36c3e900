"""Reference SQL for the queries, in DuckDB's dialect.

Each package keeps its specs in a ``sql`` directory, and tests compare the Spark queries with them.
They favour clarity over speed. A ``{name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def spec_names() -> list[str]:
    return sorted(_FILES)


def spec_sql(name: str) -> str:
    """Return the named spec's SQL with its placeholders expanded recursively."""
    statement = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{spec_sql(match[1])})", statement
    )
