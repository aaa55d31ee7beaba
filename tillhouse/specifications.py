"""Reference SQL for each job's expected result, stored in the ``sql`` folder next to the job's code.

The queries use DuckDB's dialect and read the input tables by name. They favour readability over scalability,
so they serve as documentation and as an independent check of the Spark code. A ``${name}`` placeholder
expands to the query with that name.
"""

import re
from pathlib import Path


def get_specification(name: str) -> str:
    """Return the SQL query called ``name``, with its placeholders expanded recursively."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"There are {len(paths)} SQL statements called {name}.")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_specification(match[1])})",
        paths[0].read_text("utf-8"),
    )
