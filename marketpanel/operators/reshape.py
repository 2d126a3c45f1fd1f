"""Reshaping operators: header normalization, schema conformance, pivot and unpivot."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs, identifier, literal, literals

_YEAR_COLUMN = re.compile(r" *y?([0-9]{1,4}) *")


def canonicalize_headers(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns via ``aliases``, matching trimmed, upper-case names with ``_`` as a space.

    Other columns keep their names. Raises ``ValueError`` if the result has duplicate names.
    """
    names = [
        aliases.get(name.strip(" ").upper().replace("_", " "), name)
        for name in df.columns
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns stand for {', '.join(duplicates)}")
    return df.toDF(*names)


def conform_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing ones with null."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({identifier(name) if name in existing else 'NULL'} AS {dtype}) {identifier(name)}"
            for name, dtype in schema.items()
        )
    )


def filter_attributes(
    df: DataFrame, attribute: str, values: Iterable[str]
) -> DataFrame:
    """Return the rows whose attribute exactly matches one of ``values``."""
    return df.filter(f"{attribute} IN ({literals(values)})")


def pivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    value: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot long to wide: one row per key, with a sum for each attribute in ``aliases``.

    A measure is 0 if all its values are null, and null if it has no rows. Filtered sums need
    one shuffle where ``pivot`` needs two, and hot keys are pre-aggregated before it.
    """
    sums = (
        f"sum(coalesce({value}, 0)) FILTER (WHERE {attribute} = {literal(label)}) AS {name}"
        for label, name in aliases.items()
    )
    return filter_attributes(df, attribute, aliases).groupBy(*keys).agg(*exprs(*sums))


def gather_years(df: DataFrame, id_cols: Sequence[str], dtype: str) -> DataFrame:
    """Return ``id_cols`` and a ``series`` map from year to that year's value, cast to ``dtype``.

    Year columns are detected by name: ``2019`` or ``y2019``.
    """
    years = {
        name: int(m[1]) for name in df.columns if (m := _YEAR_COLUMN.fullmatch(name))
    }
    keys = f"CAST(array({', '.join(map(str, years.values()))}) AS array<int>)"
    values = f"CAST(array({', '.join(map(identifier, years))}) AS array<{dtype}>)"
    return df.selectExpr(*id_cols, f"map_from_arrays({keys}, {values}) AS series")


def merge_consistent_years(df: DataFrame, key: str, dtype: str) -> DataFrame:
    """Merge to one wide row per key, casting years to ``dtype``. Conflicting values become null.

    Non-null values agree if min equals max, so hot keys are pre-aggregated before a single shuffle.
    """
    years = [identifier(name) for name in df.columns if _YEAR_COLUMN.fullmatch(name)]
    typed_df = df.selectExpr(
        key, *(f"CAST({year} AS {dtype}) AS {year}" for year in years)
    )
    agg_exprs = (
        f"if(min({year}) = max({year}), min({year}), NULL) AS {year}" for year in years
    )
    return (
        typed_df.groupBy(key).agg(*exprs(*agg_exprs)) if years else typed_df.distinct()
    )


def scatter_years(df: DataFrame) -> DataFrame:
    """Expand ``series`` into year columns such as ``y2019``. Inverse of :func:`gather_years`."""
    years = df.selectExpr("explode(map_keys(series)) AS year").selectExpr(
        "collect_set(year)"
    )
    year_cols = (
        f"try_element_at(series, {year}) AS y{year}"
        for year in sorted(years.first()[0])
    )
    return df.selectExpr("* EXCEPT (series)", *year_cols)


def unpivot_years(df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot ``series`` into one row per non-null entry, with its ``year`` and value.

    Do this as late as possible, since a series is much cheaper to shuffle than its exploded rows.
    """
    long_df = df.selectExpr(
        "* EXCEPT (series)", f"explode_outer(series) AS (year, {value_name})"
    )
    return long_df.filter(f"{value_name} IS NOT NULL")


def convert_units(df: DataFrame, columns: Iterable[str], factor: int) -> DataFrame:
    """Multiply the columns by an integer factor, which keeps decimals exact."""
    return df.withColumns({name: F.expr(f"{name} * {factor}") for name in columns})


def dedupe_first(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Hot keys are combined map-side."""
    return _deduplicate_by_key(df, key, "min_by", order_by)


def dedupe_last(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key."""
    return _deduplicate_by_key(df, key, "max_by", order_by)


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], agg_fn: str, order_by: str
) -> DataFrame:
    # One aggregate per column lets Spark prune the unused ones. The result is a consistent row
    # as long as rows that tie on the ordering are exact duplicates.
    value_cols = (identifier(name) for name in df.columns if name not in key)
    return df.groupBy(*key).agg(
        *exprs(*(f"{agg_fn}({c}, {order_by}) AS {c}" for c in value_cols))
    )
