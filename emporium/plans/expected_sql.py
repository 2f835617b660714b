"""Expected results as SQL (DuckDB dialect): what the order queries return.

Each ``sql/<name>.sql`` file computes one result over the raw tables
registered as views under their own names. A file may build on others, named
on its first line (``-- needs: a, b``); :func:`expected_sql` inlines them as
common table expressions. Two shorthands keep the files readable:
``PARSE_TIME(x)`` (strict 'yyyy-MM-dd HH:mm:ss' parsing) and
``TITLE_CITY(x)`` (trim, then capitalise each space-separated word).
The tests run these statements in DuckDB and compare them with the Spark
plans.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_PARSE_TIME = (
    "(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
)
_TITLE_CITY = (
    "array_to_string(list_transform(string_split(lower(trim({x}, ' ')), ' '), "
    "lambda w: upper(w[1]) || w[2:]), ' ')"
)


def _expand(text: str) -> str:
    text = re.sub(r"PARSE_TIME\(([^()]*)\)", lambda m: _PARSE_TIME.format(x=m.group(1)), text)
    return re.sub(r"TITLE_CITY\(([^()]*)\)", lambda m: _TITLE_CITY.format(x=m.group(1)), text)


@cache
def _load(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
        text = rest
    return needs, _expand(text).strip().rstrip(";")


def expected_sql(name: str) -> str:
    """The full DuckDB statement for ``name``, with its building blocks inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _load(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _load(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_load(dep)[1]}\n)" for dep in order)
    return f"WITH {ctes}\n{body}"
