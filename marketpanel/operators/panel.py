"""Time series operators for panel data: at most one row per entity and period.

Windows are partitioned by entity, so their size is bounded by the number of periods.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs


def _over_clause(key: str, period: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {key} ORDER BY {period} {frame})"


def lag_rows(
    value: str, offset: int, key: str = "iso3", period: str = "year"
) -> Column:
    """Lag ``value`` by ``offset`` rows, ignoring period gaps. A negative offset acts as a lead."""
    return F.expr(f"lag({value}, {offset}) {_over_clause(key, period)}")


def value_at_offset(
    value: str, periods: int, key: str = "iso3", period: str = "year"
) -> Column:
    """Return the value exactly ``periods`` periods earlier, or null if that row is missing."""
    frame = f"RANGE BETWEEN {periods} PRECEDING AND {periods} PRECEDING"
    return F.expr(f"first({value}) {_over_clause(key, period, frame)}")


def last_known(value: str, key: str = "iso3", period: str = "year") -> Column:
    """Forward-fill with the latest non-null value up to and including the current period."""
    return F.expr(
        f"last({value}, true) {_over_clause(key, period, 'ROWS UNBOUNDED PRECEDING')}"
    )


def latest_per_entity(
    df: DataFrame, key: str = "iso3", period: str = "year"
) -> DataFrame:
    """Return the latest row for each entity. Reuses the sort of the window functions above."""
    next_period = lag_rows(period, -1, key, period)
    return (
        df.withColumn("_successor", next_period)
        .filter("_successor IS NULL")
        .drop("_successor")
    )


def with_series(df: DataFrame, series: DataFrame, key: str = "iso3") -> DataFrame:
    """Add the entity's ``series``, a map from period to value, or null if it has none."""
    # Force a sort-merge join: Spark sizes a map as a single entry and could wrongly broadcast it.
    return df.join(series.hint("merge"), key, "left")


def align_periods(
    left: DataFrame,
    right: DataFrame,
    value: str,
    key: str = "iso3",
    period: str = "year",
) -> DataFrame:
    """Add ``value`` from ``right`` by entity and period, with no fallback to other periods.

    ``right`` is either a panel or a table with one ``series`` per entity.
    """
    if "series" not in right.columns:
        return left.join(right.select(key, period, value), [key, period], "left")
    period_value = F.expr(f"try_element_at(series, {period})")
    return with_series(left, right, key).withColumn(value, period_value).drop("series")


def period_totals(df: DataFrame, period: str, measures: Mapping[str, str]) -> DataFrame:
    """Sum each named measure per period. Nulls are ignored; an all-null measure sums to null."""
    sums = (f"sum({measure}) AS {name}" for name, measure in measures.items())
    return df.groupBy(period).agg(*exprs(*sums))


def period_gaps(df: DataFrame, key: str = "iso3", period: str = "year") -> DataFrame:
    """Return ``first_missing`` and ``last_missing`` for each gap in an entity's time series."""
    return (
        df.withColumn("_previous", lag_rows(period, 1, key, period))
        .filter(f"{period} - _previous > 1")
        .selectExpr(
            key, "_previous + 1 AS first_missing", f"{period} - 1 AS last_missing"
        )
    )
