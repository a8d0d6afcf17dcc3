"""DuckDB SQL stating what a job returns, one ``<job>.sql`` file per job that SQL can state.

Each file is DuckDB SQL over the raw tables registered as views under their own
names. The tests run it beside the Spark job and compare the two results; the jobs
themselves never run it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to its SQL, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
