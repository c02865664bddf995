"""Reference DuckDB SQL definitions of each deterministic job's expected output.

Each definition is in the `sql` folder next to its job and is written for clarity, not speed. Tests
compare the job's output against it. `{{name}}` expands to another definition as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_definition(name: str, *extra_roots: Path) -> str:
    """Load and expand `<name>.sql`, searching `extra_roots` before this package."""
    for root in (*extra_roots, _PACKAGE_DIR):
        for file in root.glob(f"*/sql/{name}.sql"):
            return expand_definitions(file.read_text(encoding="utf-8"), *extra_roots)
    raise LookupError(f"there is no definition of {name}")


def expand_definitions(sql: str, *extra_roots: Path) -> str:
    """Replace each `{{name}}` placeholder in `sql` with that definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"({load_definition(match[1], *extra_roots)})",
        sql,
    )
