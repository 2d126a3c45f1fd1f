"""Exact skyline (Pareto frontier) computation without an all-pairs comparison.

Oversized cells of points are recursively split at the mean of every score until all cells are
small. A cell is a *potential dominator* of another if its upper bounds dominate the other's lower
bounds, so child cells are only paired if their parents were. A cell is pruned as soon as the pivot
(``champion``) of a potential dominator dominates its upper bounds. Each remaining point is compared
only with the points in its cell's potential dominators, through equi-joins on the cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs
from marketpanel.runtime.scratch import materialize

POINTS_PER_CELL = 32


def compute_skyline(
    df: DataFrame, scores: Sequence[str], points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return the Pareto-optimal rows, where higher scores are better. Scores must not be null."""
    points, dominators = find_skyline_candidates(df, scores, points_per_cell)
    is_dominated = F.expr(
        f"threatened = cell AND {_dominates_sql('rival.', '', scores)}"
    )
    skyline = points.join(dominators.hint("merge"), is_dominated, "left_anti").select(
        *scores
    )
    return df.join(skyline, list(scores), "left_semi").select(*df.columns)


def find_skyline_candidates(
    df: DataFrame, scores: Sequence[str], points_per_cell: int = POINTS_PER_CELL
) -> tuple[DataFrame, DataFrame]:
    """Return candidate points by ``cell`` and potential dominators by ``threatened`` cell."""
    points = materialize(df.select(*scores).distinct().withColumn("cell", F.lit("")))
    cell_pairs = points.limit(1).selectExpr("cell AS parent", "cell AS rival_parent")
    while True:
        cells = materialize(_summarise_cells(points, scores))
        cell_pairs = materialize(_refine_cell_pairs(cell_pairs, cells, scores))
        active_cells = cells.join(cell_pairs.filter("is_beaten"), "cell", "left_anti")
        if active_cells.filter(f"size > {points_per_cell}").isEmpty():
            break
        points = materialize(
            _split_cells(points.join(active_cells, "cell"), scores, points_per_cell)
        )
        cell_pairs = cell_pairs.selectExpr(
            "cell AS parent", "rival_cell AS rival_parent"
        )

    points = points.join(active_cells, "cell", "left_semi")
    dominators = points.selectExpr(
        "cell AS rival_cell", f"struct({', '.join(scores)}) AS rival"
    )
    return points, cell_pairs.join(dominators, "rival_cell").selectExpr(
        "cell AS threatened", "rival"
    )


def _dominates_sql(left_prefix: str, right_prefix: str, scores: Sequence[str]) -> str:
    all_gte = " AND ".join(
        f"{left_prefix}{score} >= {right_prefix}{score}" for score in scores
    )
    any_gt = " OR ".join(
        f"{left_prefix}{score} > {right_prefix}{score}" for score in scores
    )
    return f"{all_gte} AND ({any_gt})"


def _summarise_cells(points: DataFrame, scores: Sequence[str]) -> DataFrame:
    stats = (
        f"struct({', '.join(f'{agg_fn}({score}) AS {score}' for score in scores)}) AS {name}"
        for name, agg_fn in {"low": "min", "mean": "avg", "high": "max"}.items()
    )
    pivot_point = (
        f"max_by(struct({', '.join(scores)}), {' + '.join(scores)}) AS champion"
    )
    return points.groupBy("cell").agg(*exprs("count(*) AS size", pivot_point, *stats))


def _refine_cell_pairs(
    parent_pairs: DataFrame, cells: DataFrame, scores: Sequence[str]
) -> DataFrame:
    """Pair each cell with its potential dominators, given the pairs of parent cells."""
    parent = f"left(cell, length(cell) - {len(scores)})"
    targets = cells.selectExpr("cell", f"{parent} AS parent", "low", "high")
    dominators = cells.selectExpr(
        "cell rival_cell", f"{parent} rival_parent", "high best", "champion"
    )
    is_dominated = f"{_dominates_sql('champion.', 'high.', scores)} AS is_beaten"
    return (
        parent_pairs.join(targets, "parent")
        .join(dominators, "rival_parent")
        .filter(_dominates_sql("best.", "low.", scores))
        .selectExpr("cell", "rival_cell", is_dominated)
    )


def _split_cells(
    points: DataFrame, scores: Sequence[str], points_per_cell: int
) -> DataFrame:
    """Append one digit per score to each cell ID. A split always separates distinct min and max."""
    digits = (
        f"int(size > {points_per_cell} AND {x} > low.{x} AND {x} >= least(mean.{x}, high.{x}))"
        for x in scores
    )
    return points.selectExpr(*scores, f"concat(cell, {', '.join(digits)}) AS cell")
