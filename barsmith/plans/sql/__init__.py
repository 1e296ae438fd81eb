"""DuckDB SQL stating the results of the named queries that SQL can state,
one file per query, named after it. The tables are views under their names."""

from __future__ import annotations

from importlib import resources


def result_statements() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(folder.iterdir(), key=lambda p: p.name)
        if f.name.endswith(".sql")
    }
