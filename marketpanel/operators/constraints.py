"""Constraints as queries, since Parquet enforces none. Each check returns its violations."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketpanel.functions.sql import literal
from marketpanel.operators.joins import union_with_label, union_all, anti_join
from marketpanel.schema import Rule

EXAMPLES_IN_MESSAGE = 10
EXAMPLE_WIDTH = 500

# Target number of rows per task when counting keys, regardless of table size.
ROWS_PER_TASK = 1_000_000

# Sampling settings for detecting hot keys: those that would fill a quarter of a task.
SAMPLES_PER_TASK = 100
HOT_KEY_SAMPLE_THRESHOLD = 25


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


class CheckFailedError(Exception):
    """Raised when a check fails. The message shows examples; ``violations`` holds all rows."""

    def __init__(self, check: str, violations: DataFrame, examples: Sequence[Row]):
        self.check = check
        self.violations = violations
        self.findings: str | None = None
        preview = "".join(
            f"\n  {str(row.asDict())[:EXAMPLE_WIDTH]}" for row in examples
        )
        super().__init__(f"check '{check}' failed, for example:{preview}")

    def keep(self, path: str) -> None:
        """Write the violations to Parquet so they can be inspected after the failed run."""
        self.violations.write.parquet(path)
        self.violations = self.violations.sparkSession.read.parquet(path)
        self.findings = path
        self.add_note(f"all findings are in {path}")


def enforce(check: str, violations: DataFrame) -> None:
    """Raise :class:`CheckFailedError` if there are any violations."""
    if examples := violations.take(EXAMPLES_IN_MESSAGE):
        raise CheckFailedError(check, violations, examples)


def check_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Validate that ``df`` has the required columns and return it. Reads no data."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return df


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that contain a null ('null_key') or are otherwise duplicated ('repeated')."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    problem = f"CASE WHEN {has_null} THEN 'null_key' WHEN count > 1 THEN 'repeated' END"
    return (
        _count_keys(df.select(*key))
        .selectExpr(*key, f"{problem} AS problem", "count AS row_count")
        .filter("problem IS NOT NULL")
    )


def _count_keys(df: DataFrame) -> DataFrame:
    """Return the exact ``count`` of each distinct row, optimized for mostly unique rows.

    Partial aggregation holds all keys of an input split in memory (tens of millions for a
    compressed file) without reducing the shuffle. Instead, rows are repartitioned into fixed-size
    partitions and counted there. Only hot keys are pre-aggregated before the shuffle. Sampling
    only identifies the hot keys and does not affect the counts.
    """
    key_cols, row_count = df.columns, df.count()
    if row_count <= ROWS_PER_TASK:
        return df.groupBy(*key_cols).count()
    key_hash = F.xxhash64(*key_cols)
    sample_counts = (
        df.sample(SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0).groupBy(key_hash).count()
    )
    is_hot = key_hash.isin(
        [
            row[0]
            for row in sample_counts.filter(
                f"count > {HOT_KEY_SAMPLE_THRESHOLD}"
            ).collect()
        ]
    )
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    subsets = df.filter(is_hot), df.filter(~is_hot).repartition(
        num_partitions, *key_cols
    )
    return union_all(subset.groupBy(*key_cols).count() for subset in subsets)


def check_foreign_key(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the fact rows whose non-null key is missing from the dimension."""
    return anti_join(fact.filter(f"{key} IS NOT NULL"), dimension, key)


def check_rules(
    df: DataFrame, rules: Sequence[Rule], found_type: str = "string"
) -> DataFrame:
    """Return each row once per violated ``rule``, with the offending value as ``found``."""
    rule_structs = ", ".join(
        f"struct({literal(rule.name)} AS rule, CAST({rule.column} AS {found_type}) AS found,"
        f" NOT ({rule.condition}) AS _broken)"
        for rule in rules
    )
    return (
        df.filter(" OR ".join(f"NOT ({rule.condition})" for rule in rules))
        .selectExpr("*", f"inline(array({rule_structs}))")
        .filter("_broken")
        .drop("_broken")
    )


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule a row violates, or null for a valid row."""
    cases = " ".join(
        f"WHEN NOT ({rule.condition}) THEN {literal(rule.name)}" for rule in rules
    )
    return F.expr(f"CASE {cases} END")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")
