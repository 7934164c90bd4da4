"""Filling parameters into the reference SQL statements.

Statements mark parameters as ``{name}``. They also hold regular
expressions with braces, so parameters are substituted by name rather than
with ``str.format``.
"""

from __future__ import annotations


def fill(sql: str, **params) -> str:
    for name, value in params.items():
        sql = sql.replace("{" + name + "}", str(value))
    return sql
