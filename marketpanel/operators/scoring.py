"""Min-max scaling of scores to [0, 1], over a table or within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.runtime.scratch import materialize


def with_aggregate(
    df: DataFrame, name: str, agg_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a global or per-group aggregate to every row.

    Uses a scalar subquery or a join, since a window would shuffle each whole group to one task.
    ``df`` is read twice, and the ``by`` columns must not be null.
    """
    if not by:
        return df.withColumn(name, df.selectExpr(agg_expr).scalar())
    summary = df.groupBy(*by).agg(F.expr(f"{agg_expr} AS {name}"))
    return df.join(materialize(summary), list(by))


def add_minmax_scores(
    df: DataFrame,
    scores: Mapping[str, str],
    by: Sequence[str] = (),
    flat: float | None = None,
) -> DataFrame:
    """Add a column per entry in ``scores``, with its expression min-max scaled to [0, 1].

    Nulls are excluded from the bounds and score null. If min equals max, the score is ``flat``.
    """
    bounds = ", ".join(
        f"min({x}) AS {s}_low, max({x}) AS {s}_high" for s, x in scores.items()
    )

    def scale(score: str, value: str) -> str:
        low = f"_bounds.{score}_low"
        high = f"_bounds.{score}_high"
        fallback = "NULL" if flat is None else flat
        return f"if({high} > {low}, double({value} - {low}) / double({high} - {low}), {fallback})"

    return with_aggregate(df, "_bounds", f"struct({bounds})", by).selectExpr(
        "* EXCEPT (_bounds)",
        *(f"{scale(s, f'({x})')} AS {s}" for s, x in scores.items()),
    )
