"""Reference SQL statements of some queries, kept beside the operators as ``.sql`` files.

Each statement states a query's result in plain SQL over views named after the tables
(``comments``, ``videos``, ...), so an independent SQL engine can check the Spark job. Only queries
whose result plain SQL states exactly have one.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("chorus.operators", "chorus.sources", "chorus.streaming")


def available() -> list[str]:
    names = []
    for pkg in _FOLDERS:
        folder = resources.files(pkg) / "sql"
        if folder.is_dir():
            names.extend(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return sorted(names)


def reference_sql(name: str) -> str:
    for pkg in _FOLDERS:
        path = resources.files(pkg) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)
