"""Helpers for quoting SQL identifiers and literals.

Expressions that are rebuilt for every field of every batch are written as SQL strings: a string
takes one JVM call, while the equivalent `Column` tree takes hundreds. Functions with the `_sql`
suffix take and return SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))
