"""Column profiling for arbitrary tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketpanel.functions.sql import exprs, identifier, literals

RANGE_TYPE = "decimal(38,4)"

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in 16 KB.
SKETCH_PRECISION = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, and range or max length.

    A single scan unpivots the table into (column, value) pairs, which are pre-aggregated before
    the shuffle. This avoids skew regardless of column cardinality.
    """
    fields = df.schema.fields
    string_casts = ", ".join(f"string({identifier(field.name)})" for field in fields)
    numeric_flags = ", ".join(
        str(isinstance(field.dataType, NumericType)) for field in fields
    )
    value_counts = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (index, text)")
        .groupBy("index", "text")
        .count()
    )
    # Add a zero-count row per column so that an empty table is still profiled.
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(fields) - 1})), NULL, 0"
    )
    return (
        value_counts.union(zero_counts)
        .selectExpr("*", f"array({numeric_flags})[index] AS is_number")
        .selectExpr(
            "*", f"if(is_number, try_cast(text AS {RANGE_TYPE}), NULL) AS number"
        )
        .groupBy("index")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(if(text IS NULL, count, 0)) AS null_count",
                "count(text) AS distinct_count",
                "min(number) AS lowest",
                "max(number) AS highest",
                "max(if(is_number, NULL, length(text))) AS max_length",
            )
        )
        .selectExpr(
            f"array({literals(df.columns)})[index] AS column_name",
            "index + 1 AS position",
            "* EXCEPT (index)",
        )
    )


def estimate_distinct(*columns: str) -> Column:
    """Build an approximate distinct count over ``columns``, skipping rows where any is null."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    row_hash = f"if({is_complete}, xxhash64({', '.join(columns)}), NULL)"
    sketch = f"hll_sketch_agg({row_hash}, {SKETCH_PRECISION})"
    # Union the sketch with itself to discard state that depends on insertion order, which
    # would otherwise affect the estimate.
    return F.expr(f"hll_sketch_estimate(hll_union({sketch}, {sketch}))")
