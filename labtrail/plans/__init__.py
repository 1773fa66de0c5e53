"""Report and diagnostic queries: each takes a session and a source folder and returns a DataFrame.

Beside each module, ``<query>.sql`` files state in DuckDB SQL what a query
returns, in the plain join-then-group form; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement that states what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
