"""Reference SQL definitions for validating job output against another engine.

Each deterministic job has a ``.sql`` file of the same name next to its code, written in DuckDB's
dialect and not optimized for speed. A statement reads its input tables by name. It can also
reference other ``.sql`` files as tables, the ``typed_``, ``timed_`` and ``latest_<dataset>``
views, and a few macros such as ``read_time`` and ``read_number``.
"""

import re
from functools import cache
from pathlib import Path

from gridtide.sources.catalog import DATASETS

# SQL macros that take column names as arguments, substituted for $1 and $2.
_MACROS = {
    "read_number": r"""CASE
        WHEN regexp_full_match($1, ' *[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)? *')
            AND isfinite(try_cast(replace($1, ',', '') AS DOUBLE))
        THEN try_cast(replace($1, ',', '') AS DOUBLE) END""",
    "read_time": r"""CASE
        WHEN contains($1, '0000') THEN NULL
        WHEN regexp_full_match($1, '(?i) *[a-z]{3} \d\d?, \d{4}( \d\d?:\d\d [ap]m)? *')
        THEN try_strptime(trim($1, ' '), ['%b %d, %Y %I:%M %p', '%b %d, %Y'])
        WHEN regexp_full_match($1, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
        THEN try_strptime(trim($1, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END""",
    "pearson": """CASE
        WHEN min($1 + 0 * $2) < max($1 + 0 * $2) AND min($2 + 0 * $1) < max($2 + 0 * $1)
        THEN corr($1, $2) END""",
    "line_slope": "CASE WHEN min($2 + 0 * $1) < max($2 + 0 * $1) THEN regr_slope($1, $2) END",
}

_DATASET_VIEWS = {
    "typed_{name}": """
        SELECT row_id, market_id, area_id, received_at,
            read_time(start_date) AS start_ts, read_time(end_date) AS end_ts, {numbers}
        FROM {name}""",
    "timed_{name}": "SELECT * FROM typed_{name} WHERE start_ts IS NOT NULL",
    "latest_{name}": """
        SELECT * FROM timed_{name}
        QUALIFY row_number() OVER (
            PARTITION BY area_id, start_ts ORDER BY received_at DESC, row_id DESC) = 1""",
}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _build_statements()


def get_sql_definition(name: str) -> str:
    """Return the named SQL definition as an executable query."""
    return inline_dependencies(_build_statements()[name])


def inline_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs and expand its macros."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str, sql: str) -> None:
        sql = re.sub("--.*", "", sql)
        for token in re.findall(r"\w+", sql):
            if token in _build_statements() and token not in ctes:
                add_cte(token, _build_statements()[token])
        ctes[relation] = f"{relation} AS MATERIALIZED ({sql})"

    add_cte("result", query)
    statement = "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"
    return re.sub(
        rf"({'|'.join(_MACROS)})\(([\w.]+)(?:, ([\w.]+))?\)",
        lambda match: _MACROS[match[1]]
        .replace("$1", match[2])
        .replace("$2", match[3] or ""),
        statement,
    )


@cache
def _build_statements() -> dict[str, str]:
    statements = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    for name, dataset in DATASETS.items():
        measures_sql = ", ".join(
            f"read_number({measure}) AS {measure}" for measure in dataset.measures
        )
        for view, template in _DATASET_VIEWS.items():
            statements[view.format(name=name)] = template.format(
                name=name, numbers=measures_sql
            )
    return statements
