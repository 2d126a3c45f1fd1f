"""Sensitivity analysis of the market shortlist."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.plans import marts, revisions, sensitivity
from marketpanel.queries.dataset import Dataset
from marketpanel.sources import tables


def rank_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twelve markets for each saved strategy (weights and minimum population)."""
    dataset = Dataset(spark, data_dir)
    return sensitivity.rank_by_strategy(
        dataset.markets, dataset.table(tables.STRATEGIES)
    )


def rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive each market's rank is to the scoring weights."""
    dataset = Dataset(spark, data_dir)
    return sensitivity.rank_stability(dataset.markets, dataset.table(tables.STRATEGIES))


def hedged_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three markets that together hedge across size-led and growth-led strategies."""
    dataset = Dataset(spark, data_dir)
    return sensitivity.hedged_shortlist(
        dataset.markets, dataset.table(tables.STRATEGIES)
    )


def undominated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal markets across the four scores, independent of any weights."""
    return sensitivity.undominated_markets(Dataset(spark, data_dir).markets)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ranking from five years ago against subsequent market growth."""
    return sensitivity.scorecard_backtest(Dataset(spark, data_dir).per_person)


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three markets as of each year since 1990."""
    return sensitivity.rank_history(Dataset(spark, data_dir).per_person)


def rank_changes_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which markets enter or leave the shortlist after the publisher's revisions."""
    dataset = Dataset(spark, data_dir)
    revised_facts_df = revisions.preview_revised_facts(
        dataset.sources, dataset.table(tables.REVISIONS), dataset.countries
    )
    revised_per_capita_df = marts.consumption_per_capita(
        revised_facts_df.join(dataset.countries, "iso3"), dataset.population
    )
    return sensitivity.compare_rankings(dataset.per_person, revised_per_capita_df)
