"""Sensitivity analysis of the shortlist across alternative weights, earlier years and revisions.

There are few cohorts, but each may contain most countries, so no cohort is ranked or scaled in a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.measures import ratio, weighted_score
from marketpanel.functions.sql import exprs
from marketpanel.operators.joins import union_with_label
from marketpanel.operators.ordering import exact_median, rank_rows, top_k
from marketpanel.operators.scoring import add_minmax_scores, with_aggregate
from marketpanel.operators.skyline import compute_skyline
from marketpanel.plans.dashboard import TREND_START_YEAR
from marketpanel.plans.marts import (
    SCORECARD_SCORES,
    get_latest_metrics,
    build_yearly_metrics,
)
from marketpanel.plans.ranking import (
    DEFAULT_STRATEGY,
    TOP_N,
    SCORES,
    SHORTLIST_LENGTH,
    SCORE_WEIGHT_COLUMNS,
    Strategy,
    get_ranking_order,
    score_cohort,
    compute_component_scores,
)
from marketpanel.runtime.scratch import materialize


def score_strategies(markets: DataFrame, strategies: DataFrame) -> DataFrame:
    """Score each strategy's cohort, computing component scores once per population threshold."""
    thresholds = strategies.selectExpr("collect_set(min_population)").scalar()
    cohorts = (
        markets.withColumn("floors", thresholds)
        .selectExpr("* EXCEPT (floors)", "explode(floors) AS min_population")
        .filter("population >= min_population")
    )
    return (
        compute_component_scores(cohorts, by=["min_population"])
        .join(strategies, "min_population")
        .withColumn("composite", weighted_score(SCORE_WEIGHT_COLUMNS))
    )


def rank_by_strategy(
    markets: DataFrame, strategies: DataFrame, limit: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return the top ``limit`` markets for each saved strategy."""
    top_markets = top_k(
        score_strategies(markets, strategies),
        get_ranking_order(),
        limit,
        by=["strategy_id"],
    )
    return top_markets.select(
        "strategy_id", "rank", "iso3", "country_name", "composite"
    )


def rank_stability(markets: DataFrame, strategies: DataFrame) -> DataFrame:
    """Return each market's best, worst and mean rank across the strategies it qualifies for."""
    scores = score_strategies(markets, strategies).select(
        "strategy_id", "iso3", "composite"
    )
    return (
        rank_rows(scores, get_ranking_order(), by=["strategy_id"])
        .groupBy("iso3")
        .agg(
            *exprs(
                "count(*) AS strategy_count",
                f"count_if(rank <= {TOP_N}) AS top3_count",
                "min(rank) AS best_rank",
                "max(rank) AS worst_rank",
                "avg(rank) AS mean_rank",
            )
        )
    )


def undominated_markets(
    markets: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the cohort's non-dominated markets. Only the strategy's ``min_population`` matters."""
    cohort = materialize(score_cohort(markets, strategy).select("iso3", *SCORES))
    return compute_skyline(cohort, SCORES)


def hedged_shortlist(markets: DataFrame, strategies: DataFrame) -> DataFrame:
    """Select three distinct markets to hedge across size-led and growth-led strategies.

    A market's *fit* for a strategy is its composite divided by that strategy's top composite, or 0
    below the population threshold. ``size_fit`` is the mean fit over strategies that weight size
    and population at least as much as growth and headroom, and ``growth_fit`` over those that do
    the reverse. Strategies are deduplicated by their settings, and all-zero weights are ignored.

    The 'size' pick has the best size fit and the 'growth' pick the best growth fit of the rest.
    The 'anchor' is the remaining market that maximises the lower of its two fits.
    """
    size_bias = "w_size + w_population - w_growth - w_headroom"
    distinct_strategies = (
        strategies.filter(f"{' + '.join(SCORE_WEIGHT_COLUMNS.values())} > 0")
        .groupBy("min_population", *SCORE_WEIGHT_COLUMNS.values())
        .agg(F.expr("min(strategy_id) AS strategy_id"))
        .selectExpr(
            "*",
            f"int({size_bias} >= 0) AS size_led",
            f"int({size_bias} <= 0) AS growth_led",
        )
    )
    strategies_with_counts = with_aggregate(
        distinct_strategies,
        "camps",
        "struct(sum(size_led) AS size, sum(growth_led) AS growth)",
    )
    scores = score_strategies(markets, materialize(strategies_with_counts))
    fit_scores = materialize(
        with_aggregate(scores, "winner", "max(composite)", by=["strategy_id"])
        .withColumn("fit", ratio("composite", "winner"))
        .groupBy("iso3", "country_name")
        .agg(
            *exprs(
                "coalesce(sum(try_divide(fit * size_led, camps.size)), 0) AS size_fit",
                "coalesce(sum(try_divide(fit * growth_led, camps.growth)), 0) AS growth_fit",
            )
        )
    )
    sort_exprs = {
        "size": "size_fit",
        "growth": "growth_fit",
        "anchor": "least(size_fit, growth_fit)",
    }
    selected = {}
    for role, sort_expr in sort_exprs.items():
        selected[role] = fit_scores.orderBy(F.expr(sort_expr).desc(), "iso3").limit(1)
        fit_scores = fit_scores.join(selected[role].select("iso3"), "iso3", "left_anti")
    return union_with_label(selected, "role")


def _materialize_ranking_inputs(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize only the columns needed for ranking, since they are read several times."""
    metric_cols = (
        "market_size_kg",
        "kg_per_capita",
        "population",
        "per_capita_growth_5y",
    )
    return materialize(metrics.select("iso3", *metric_cols, *extra_cols))


def _recompute_cohort_scores(
    metrics: DataFrame, strategy: Strategy, by: Sequence[str] = ()
) -> DataFrame:
    """Score the cohort in each ``by`` group, recomputing the scorecard's bounds per group."""
    score_inputs = {
        score: value for score, value in SCORECARD_SCORES.items() if score in SCORES
    }
    return score_cohort(add_minmax_scores(metrics, score_inputs, by), strategy, by)


def scorecard_backtest(
    per_capita_df: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    limit: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the shortlist as of five years before the last fact year, with subsequent growth."""
    metrics = _materialize_ranking_inputs(
        build_yearly_metrics(per_capita_df), "latest_year", "next_year"
    )
    with_cutoff = with_aggregate(
        metrics, "cutoff_year", f"max(latest_year) - {model.HORIZON_YEARS}"
    )
    as_of_cutoff = with_cutoff.filter(
        "latest_year <= cutoff_year AND coalesce(next_year > cutoff_year, true)"
    )
    later_growth = with_cutoff.filter(
        f"latest_year = cutoff_year + {model.HORIZON_YEARS} AND kg_per_capita IS NOT NULL"
    ).selectExpr("iso3", "per_capita_growth_5y AS later_growth")
    cohort = materialize(
        _recompute_cohort_scores(as_of_cutoff, strategy)
        .join(later_growth, "iso3", "left")
        .selectExpr(
            "iso3",
            "cutoff_year",
            "composite",
            "later_growth",
            "later_growth > 0 AS grew",
        )
    )
    return (
        top_k(cohort, get_ranking_order(), limit)
        .select("rank", *cohort.columns)
        .withColumn(
            "cohort_median_growth",
            exact_median(cohort, "later_growth", "iso3").scalar(),
        )
    )


def rank_history(
    per_capita_df: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    start_year: int = TREND_START_YEAR,
    limit: int = TOP_N,
) -> DataFrame:
    """Return the top markets as of each fact year from ``start_year`` on, in a single pass.

    Each country's metrics are forward-filled until its next year with data.
    """
    valid_until = f"coalesce(next_year - 1, {model.LAST_YEAR}) AS until"
    in_range = (
        build_yearly_metrics(per_capita_df)
        .selectExpr("*", valid_until)
        .filter(f"until >= {start_year:d}")
    )
    metrics = _materialize_ranking_inputs(in_range, "latest_year", "until")
    years = f"array_intersect(sequence(greatest(latest_year, {start_year}), until), fact_years)"
    as_of = with_aggregate(
        metrics, "fact_years", "collect_set(latest_year)"
    ).selectExpr("* EXCEPT (fact_years)", f"explode({years}) AS as_of_year")
    by = ["as_of_year"]
    top_markets = top_k(
        _recompute_cohort_scores(as_of, strategy, by), get_ranking_order(), limit, by
    )
    return top_markets.select("as_of_year", "rank", "iso3", "latest_year", "composite")


def compare_rankings(
    before: DataFrame,
    after: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    limit: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return markets shortlisted in either per-capita mart snapshot, with their ranks in both."""
    by = ["side"]
    snapshots = union_with_label(
        {"before": get_latest_metrics(before), "after": get_latest_metrics(after)},
        "side",
    )
    scores = _recompute_cohort_scores(
        _materialize_ranking_inputs(snapshots, "side"), strategy, by
    )
    ranked = rank_rows(
        scores.select("side", "iso3", "composite"), get_ranking_order(), by
    )
    shortlisted = ranked.filter(f"rank <= {limit:d}").select("iso3")
    pivot_exprs = (
        f"max(if(side = '{side}', {metric}, NULL)) AS {metric}_{side}"
        for metric in ("rank", "composite")
        for side in ("before", "after")
    )
    change_type = f"""
        CASE WHEN rank_before <= {limit} AND rank_after <= {limit} THEN 'stayed'
             WHEN rank_before <= {limit} THEN 'left' ELSE 'entered' END"""
    return (
        ranked.join(shortlisted, "iso3", "left_semi")
        .groupBy("iso3")
        .agg(*exprs(*pivot_exprs))
        .withColumn("change", F.expr(change_type))
    )
