"""Fill parameters into the DuckDB statements kept beside each operator.

Placeholders are ``{name}``; only the names given are replaced, so braces
that belong to the SQL (regex quantifiers, list literals) stay untouched.
"""

from __future__ import annotations


def sql_literal(value: object) -> str:
    """A SQL literal for a string, an integer or a list of integers."""
    if isinstance(value, bool):
        raise TypeError("booleans are not parameters")
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (list, tuple)):
        return ", ".join(sql_literal(v) for v in value)
    return "'" + str(value).replace("'", "''") + "'"


def render(template: str, **params: object) -> str:
    out = template
    for key, value in params.items():
        out = out.replace("{" + key + "}", sql_literal(value))
    return out
