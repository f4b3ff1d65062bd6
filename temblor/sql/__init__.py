"""Reference SQL (DuckDB dialect) stating what a job returns, one ``<job>.sql`` file each.

Each statement reads the landed tables as views named after them (``quake_events``,
``feed_documents``, ``fetch_attempts``, ``quake_messages``) and is used by the tests to check
the Spark job of the same name. ``@name@`` in a statement stands for the statement of that name.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference statement."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return {name: complete(text, out) for name, text in sorted(out.items())}


def complete(text: str, statements: dict[str, str]) -> str:
    """A statement with the ones that it names written out."""
    return re.sub(r"@(\w+)@", lambda m: f"({complete(statements[m[1]], statements)})", text)
