"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``{query}.sql`` file beside this module reads the desk's tables as views
named after them; the tests run it in DuckDB and compare with the Spark query.
``{accepted}`` in a file stands for the common table expressions in ``_accepted.sql``,
and ``{accepted_on_time}`` for the same over the tables ``on_time`` and ``there``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    accepted = (_HERE / "_accepted.sql").read_text(encoding="utf-8")
    on_time = accepted.replace("FROM order_lines", "FROM there").replace("FROM sheet_files", "FROM on_time")
    return text.replace("{accepted_on_time}", on_time).replace("{accepted}", accepted)


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
