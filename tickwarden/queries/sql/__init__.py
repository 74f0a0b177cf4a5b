"""Independent DuckDB SQL reference implementations of the built-in queries.

Each ``.sql`` file reads the input tables through views of the same name. The test suite compares
the query results against these statements; they are never run in production.

:func:`load` expands three macros. ``{name}`` inlines another file as a subquery. Because DuckDB
divides decimals as doubles, ``MEAN[total; count]`` and ``PERCENT[part; whole]`` use integer
division and round half away from zero, to eight and four decimal places respectively.
"""

import re
from importlib import resources


def names() -> list[str]:
    """List the queries that have reference SQL, excluding underscore-prefixed shared fragments."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name[:-4] for name in file_names if name.endswith(".sql") and name[0] != "_"
    )


def load(name: str) -> str:
    """Load a SQL statement and expand its macros."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql = re.sub(
        r"MEAN\[(.+?); (.+?)\]", lambda m: _decimal_division_sql(m[1], m[2], 1, 8), sql
    )
    sql = re.sub(
        r"PERCENT\[(.+?); (.+?)\]",
        lambda m: _decimal_division_sql(m[1], m[2], 100, 4),
        sql,
    )
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{load(m[1])})", sql)


def _decimal_division_sql(
    numerator: str, denominator: str, factor: int, scale: int
) -> str:
    to_int = "(({})::DECIMAL(38,8) * 100000000)::HUGEINT"
    num = to_int.format(numerator)
    denom = to_int.format(denominator)
    multiplier = factor * 10**scale
    magnitude = (
        f"(abs({num}) * {2 * multiplier} + abs({denom})) // nullif(2 * abs({denom}), 0)"
    )
    return f"((sign({num}) * sign({denom}) * ({magnitude}))::DECIMAL(28,0) * {10**-scale:.{scale}f})"
