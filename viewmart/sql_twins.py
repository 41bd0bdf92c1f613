"""Independent DuckDB reference implementations of the Spark queries.

A query's equivalent SQL is in ``sql/<query name>.sql`` next to its module, and the tests compare their results.
A ``{{ name }}`` placeholder expands to the shared SQL fragment of that name in ``plans/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL for a query function, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: _render_sql_template(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        template,
    )
