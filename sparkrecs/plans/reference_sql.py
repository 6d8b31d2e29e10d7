"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file states what the job of the same name returns,
over the raw tables registered as views under their own names. A file may
embed another one as ``{other_name}``. The texts serve as independent checks
of the Spark jobs (they are run by DuckDB in the tests).
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def names() -> list[str]:
    """Names of all reference queries."""
    folder = resources.files("sparkrecs.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of ``name`` with embedded queries expanded."""
    text = resources.files("sparkrecs.plans").joinpath("sql", f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: load(m.group(1)), body).strip().rstrip(";")
