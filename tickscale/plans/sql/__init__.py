"""What the queries return, stated independently in DuckDB SQL. The tests compare the two.

Each file holds one query over the input tables and over other files, which it names like tables.
Files in `parts` are shared steps. `$name` inserts a file's text, so that a detector's rule can be
applied to whichever `path` of prices the surrounding query defines.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


@cache
def _load_statements() -> dict[str, str]:
    files = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    return {name: Template(text).safe_substitute(files) for name, text in files.items()}


def has_statement(name: str) -> bool:
    """Whether SQL states this query's result."""
    return (_SQL_DIR / f"{name}.sql").exists()


def steps(name: str) -> dict[str, str]:
    """The text of a file and of all that it builds on, by name, each after those it needs."""
    text, needed = _load_statements()[name], {}
    for other in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
        if other in _load_statements():
            needed |= steps(other)
    return needed | {name: text}


def get_statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    definitions = ",\n".join(
        f"{step} AS (\n{text})" for step, text in steps(name).items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
