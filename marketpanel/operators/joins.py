"""Joins that handle skewed keys.

Nothing here forces a broadcast. Spark broadcasts a side that is below its size threshold, and
otherwise shuffles both and splits the skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from marketpanel.functions.sql import exprs, literal


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffles. The rebalance hint stops the join reusing the aggregate's partitioning.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in ``lookup``. Duplicate lookup keys do not cause fan-out."""
    return lookup_join(df, lookup.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``lookup``."""
    return lookup_join(df, lookup.select(key).distinct(), key, "left_anti")


def key_difference(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Return the non-null keys found in exactly one table, with that table's name as ``side``."""
    labeled = union_with_label(
        {name: df.select(key) for name, df in tables.items()}, "side"
    )
    grouped = labeled.filter(f"{key} IS NOT NULL").distinct().groupBy(key)
    return (
        grouped.agg(*exprs("min(side) AS side", "count(*) AS _sides"))
        .filter("_sides = 1")
        .drop("_sides")
    )


def union_with_label(tables: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in tables.items()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, ahead of a step with high fan-out.

    AQE sizes partitions by input bytes, which yields too few partitions for such a step.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), key
    )
