"""Plain-SQL statements of what the jobs compute, used to check them.

Each `<job>.sql` in this folder states one job's result over the raw feeds, registered as views
under their table names, in DuckDB's dialect. The curated tables (branches, tx,
customers, loans) are defined once in `curated_tables.sql` and prepended as common
table expressions. A job file may start with its own `WITH`; its expressions are
appended to the shared ones.
"""

from importlib import resources

_SQL = resources.files("ledgerline.operators.sql")


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in _SQL.iterdir()
        if p.name.endswith(".sql") and p.name != "curated_tables.sql"
    )


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The complete statement for one job."""
    shared = _strip_comments((_SQL / "curated_tables.sql").read_text()).strip()
    own = _strip_comments((_SQL / f"{name}.sql").read_text()).strip()
    if own.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {shared},\n{own[14:].lstrip()}"
    if own[:4].upper() == "WITH":
        return f"WITH {shared},\n{own[4:].lstrip()}"
    return f"WITH {shared}\n{own}"
