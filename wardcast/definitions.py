"""Reference DuckDB SQL that defines the expected job outputs in terms of the input tables.

The queries live in the ``sql`` directories next to the code. They favour clear correctness over performance,
and the tests validate the Spark jobs against them. In a template, ``${name}`` expands to the named query,
and ``${name(a, b)}`` expands to the named expression with the arguments substituted for ``$1`` and ``$2``.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_PLACEHOLDER = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")


def render_sql(name: str, *args: str) -> str:
    """Render the SQL template ``name``, expanding its placeholders recursively."""
    template = re.sub(
        r"\$(\d)",
        lambda match: args[int(match[1]) - 1],
        SQL_FILES[name].read_text("utf-8"),
    )
    return _PLACEHOLDER.sub(
        lambda match: f"(\n{render_sql(match[1], *(match[2] or '').split(', '))})",
        template,
    )
