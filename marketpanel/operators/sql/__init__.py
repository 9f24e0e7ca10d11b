"""SQL restatements of jobs, used to test them against an independent engine.

Each ``<job>.sql`` file states, over tables registered as views under their
names, what the job of that name returns. Files are loaded by name. ``{job}``
in a file stands for the SQL of another job.
"""

from __future__ import annotations

import re
from importlib import resources


def restatements() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file in this package."""
    texts = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            texts[entry.name[: -len(".sql")]] = entry.read_text()

    def whole(name: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda found: whole(found[1]) if found[1] in texts else found[0], texts[name])

    return {name: whole(name) for name in sorted(texts)}
