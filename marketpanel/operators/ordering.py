"""Top-k, ranking and median operators that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs
from marketpanel.operators.scoring import with_aggregate
from marketpanel.runtime.scratch import materialize


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of the table or of each group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` before the shuffle.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(f"rank <= {k}")


def count_within_blocks(df: DataFrame, block_expr: str) -> DataFrame:
    """Add a block ID and a per-partition row counter for :func:`assign_row_numbers`.

    ``block_expr`` orders the blocks within a group. Each block must lie in one partition with
    its rows contiguous and sorted, like an input split of a text file.
    """
    return df.selectExpr(
        "*", f"{block_expr} AS _block", "monotonically_increasing_id() AS _count"
    )


def assign_row_numbers(
    df: DataFrame, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign 1-based row numbers within each group, using a window over one row per block.

    ``df`` is the full output of :func:`count_within_blocks`, in any order. It must be materialized
    so that task retries or different input splits cannot change the counters.
    """
    partition_by = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets = (
        df.groupBy(*by, "_block")
        .agg(*exprs("count(*) AS _rows", "max(_count) AS _last"))
        .selectExpr(
            *by,
            "_block",
            f"sum(_rows) OVER ({partition_by} ORDER BY _block) - _last AS _shift",
        )
    )
    return df.join(materialize(offsets), [*by, "_block"]).selectExpr(
        "* EXCEPT (_block, _count, _shift)", f"_count + _shift AS {output_col}"
    )


def rank_rows(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` over the table or within each group, using a distributed sort.

    ``order_by`` should end in a unique tiebreaker, which also lets a large tie span several tasks.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed_df = materialize(count_within_blocks(sorted_df, "spark_partition_id()"))
    return assign_row_numbers(indexed_df, "rank", by)


def exact_median(df: DataFrame, value: str, id_col: str) -> DataFrame:
    """Return one row with the ``median`` of the non-null values, or null if there are none.

    Avoids Spark's built-in ``median``, which holds all distinct values in one task's memory.
    """
    ranked = rank_rows(
        df.select(value, id_col).filter(f"{value} IS NOT NULL"), [value, id_col]
    )
    middle = with_aggregate(ranked, "n", "count(*)").filter(
        "rank IN ((n + 1) div 2, n div 2 + 1)"
    )
    return middle.selectExpr(f"avg({value}) AS median")
