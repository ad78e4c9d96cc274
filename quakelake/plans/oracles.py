"""Reference SQL (DuckDB dialect) stating what a query returns, for testing
the Spark queries against an independent engine over the same tables.

Each ``sql/<name>.sql`` file holds one query over views named like the
tables. ``{name}`` in a file stands for the text of ``sql/<name>.sql`` as a
subquery; files used only that way are building blocks, not queries.
"""

from __future__ import annotations

from importlib import resources

BLOCKS = ("latest_event_log", "gold_after_start")


def _text(name: str) -> str:
    return resources.files("quakelake.plans").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete SQL of query ``name`` with its building blocks expanded."""
    sql = _strip_comments(_text(name))
    for _ in range(3):
        for block in BLOCKS:
            sql = sql.replace("{" + block + "}", _strip_comments(_text(block)))
    return sql


def oracle_queries() -> dict[str, str]:
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files("quakelake.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql")
    )
    return {n: reference_sql(n) for n in names if n not in BLOCKS}
