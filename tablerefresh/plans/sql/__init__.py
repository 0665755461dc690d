"""Expected results of the incident jobs as SQL, one ``<job>.sql`` file per job.

Each file states in DuckDB SQL what its job returns, over the tables
registered as views under their own names, with loads stamped
2024-02-01 00:00:00.  The tests compare the jobs with them.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to the SQL stating its result."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
