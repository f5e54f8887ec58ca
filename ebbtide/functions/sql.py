"""Helpers for rendering literals and identifiers as Spark SQL.

Expressions that are generated per feature are written as SQL, because building them from
``Column`` operators takes a round trip to the JVM for every operator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | float) -> str:
    """Render an exact string or double literal. Strings with special characters are hex-encoded to avoid escaping."""
    if not isinstance(value, str):
        return f"({float(value)!r}D)"
    return (
        f"'{value}'"
        if re.fullmatch(r"[A-Za-z0-9_]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def array_of(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def sum_of(expressions: Iterable[str]) -> str:
    """Build a SQL sum of one or more terms, adding them pairwise to keep the expression tree shallow."""
    terms = list(expressions)
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})"
