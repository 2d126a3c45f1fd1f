"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods like ``agg`` with no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def empty_query(schema: Mapping[str, str]) -> str:
    """Build a query that returns no rows and has the given column names and types."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) {identifier(name)}" for name, dtype in schema.items()
    )
    return f"SELECT {null_columns} WHERE false"
