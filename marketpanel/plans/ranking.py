"""Market entry ranking, computed from only the scorecard and per-capita growth marts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.measures import scale_round, weighted_score
from marketpanel.operators.joins import lookup_join
from marketpanel.operators.ordering import rank_rows, top_k
from marketpanel.operators.scoring import add_minmax_scores

SHORTLIST_LENGTH = 12
TOP_N = 3

# Maps each component of the composite score to its weight column.
SCORE_WEIGHT_COLUMNS = {
    "pcgrowth_score": "w_growth",
    "headroom_score": "w_headroom",
    "size_score": "w_size",
    "population_score": "w_population",
}
SCORES = tuple(SCORE_WEIGHT_COLUMNS)


@dataclass(frozen=True)
class Strategy:
    """Score weights and the minimum population for a ranking. Weights need not sum to 1."""

    w_growth: float = 0.40
    w_headroom: float = 0.30
    w_size: float = 0.15
    w_population: float = 0.15
    min_population: int = 20_000_000

    def __post_init__(self):
        for weight in SCORE_WEIGHT_COLUMNS.values():
            if not 0 <= getattr(self, weight) <= 1:
                raise ValueError(f"{weight} must lie between 0 and 1")

    def composite(self) -> Column:
        return weighted_score(
            {score: getattr(self, w) for score, w in SCORE_WEIGHT_COLUMNS.items()}
        )


DEFAULT_STRATEGY = Strategy()


def get_ranking_order() -> list[Column]:
    """Return the sort order for all rankings: unrounded composite descending, then ``iso3``."""
    return [F.desc("composite"), F.asc("iso3")]


def join_metrics(scorecard: DataFrame, per_capita_growth: DataFrame) -> DataFrame:
    """Join per-capita growth to the scorecard to build the ``markets`` input for rankings."""
    return scorecard.join(
        per_capita_growth.select("iso3", "per_capita_growth_5y"), "iso3", "left"
    )


def compute_component_scores(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four component scores for a cohort, or for each cohort grouped by ``by``.

    Growth and headroom are min-max scaled within the cohort. Nulls count as 0, so a market with
    null consumption has the most headroom. Size and population keep the scorecard's scale.
    """
    score_inputs = {
        "pcgrowth_score": "coalesce(per_capita_growth_5y, 0)",
        "headroom_score": "coalesce(kg_per_capita, 0)",
    }
    return (
        add_minmax_scores(cohort, score_inputs, by, flat=0)
        .withColumn("headroom_score", F.expr("1 - headroom_score"))
        .fillna(0, ["size_score", "population_score"])
    )


def score_cohort(
    markets: DataFrame, strategy: Strategy = DEFAULT_STRATEGY, by: Sequence[str] = ()
) -> DataFrame:
    """Return markets meeting the minimum population, with component and composite scores."""
    cohort = markets.filter(f"population >= {strategy.min_population:d}")
    return compute_component_scores(cohort, by).withColumn(
        "composite", strategy.composite()
    )


def rank_markets(
    markets: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    limit: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``limit`` markets, with metrics rounded for display after ranking."""
    display_cols = {
        "composite": scale_round("composite", 3),
        "growth_pct": scale_round("per_capita_growth_5y", 1, multiply=100),
        "kg_per_capita": scale_round("kg_per_capita", 2),
    }
    return (
        top_k(score_cohort(markets, strategy), get_ranking_order(), limit)
        .withColumns(display_cols)
        .select(
            "rank",
            "iso3",
            "country_name",
            *display_cols,
            "market_size_kg",
            "population",
        )
    )


def trace_name_outcomes(
    resolution: DataFrame,
    countries: DataFrame,
    markets: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Return each source name's market ``rank``, or the step that dropped it in ``fate``."""
    imputed_flag = (
        "per_capita_growth_5y IS NULL OR kg_per_capita IS NULL AS scored_on_unknowns"
    )
    cohort = score_cohort(markets, strategy).selectExpr(
        "iso3", "composite", imputed_flag
    )
    country_status = (
        countries.selectExpr("iso3", "true AS is_country")
        .join(markets.select("iso3", "latest_year", "population"), "iso3", "left")
        .join(rank_rows(cohort, get_ranking_order()), "iso3", "left")
    )
    outcome = """
        CASE WHEN status = 'excluded' THEN 'excluded'
             WHEN iso3 IS NULL THEN 'unresolved'
             WHEN is_country IS NULL THEN 'rejected_country'
             WHEN latest_year IS NULL THEN 'no_facts'
             WHEN population IS NULL THEN 'no_population'
             WHEN rank IS NULL THEN 'below_floor'
             ELSE 'ranked' END AS fate"""
    return lookup_join(resolution, country_status, "iso3", "left").selectExpr(
        "source_name",
        "iso3",
        outcome,
        "latest_year",
        "population",
        "rank",
        "scored_on_unknowns",
    )
