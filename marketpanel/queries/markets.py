"""Jobs that compute the marts, market ranking and related analyses directly from the sources."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.joins import union_all
from marketpanel.plans import dashboard, load, marts, ranking, trends
from marketpanel.plans.ranking import DEFAULT_STRATEGY, SHORTLIST_LENGTH, Strategy
from marketpanel.queries.dataset import Dataset, open_warehouse


def consumption_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-capita consumption in kilograms for each country and year."""
    return Dataset(spark, data_dir).per_person


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate (CAGR) of consumption over five reported years."""
    return marts.market_growth(Dataset(spark, data_dir).consumption)


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score market size, growth and population from 0 to 1 for each country's latest year."""
    return marts.market_scorecard(Dataset(spark, data_dir).standings)


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate world consumption and production by year."""
    return marts.global_trend(Dataset(spark, data_dir).consumption)


def per_capita_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's latest per-capita consumption with exactly five years earlier."""
    return marts.per_capita_growth(
        marts.get_latest_metrics(Dataset(spark, data_dir).per_person)
    )


def cohort_scores(
    spark: SparkSession, data_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute the four scores and weighted composite for markets above the population threshold."""
    scores = ranking.score_cohort(Dataset(spark, data_dir).markets, strategy)
    return scores.select("iso3", *ranking.SCORES, "composite")


def rank_markets(
    spark: SparkSession,
    data_dir: str,
    strategy: Strategy = DEFAULT_STRATEGY,
    length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Rank the markets and return the market entry shortlist."""
    return ranking.rank_markets(Dataset(spark, data_dir).markets, strategy, length)


def trace_names_to_ranking(
    spark: SparkSession, data_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return each reported name with its rank, or the step at which it was filtered out."""
    dataset = Dataset(spark, data_dir)
    return ranking.trace_name_outcomes(
        dataset.resolution, dataset.countries, dataset.markets, strategy
    )


def market_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-capita consumption and its five-year growth for each sizeable market."""
    return dashboard.market_landscape(
        marts.get_latest_metrics(Dataset(spark, data_dir).per_person)
    )


def consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return world consumption in million tonnes for each year since 1990."""
    return dashboard.get_consumption_trend(global_trend(spark, data_dir))


def query_marts_by_floor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the two country marts and query the scorecard in SQL at each population threshold."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.release() as release:
        load.build_country_marts(release, Dataset(spark, data_dir).per_person)
    reader = dashboard.MartReader(warehouse.current())
    return union_all(
        reader.query(dashboard.MARKETS_BY_MIN_POPULATION_SQL, min_population=threshold)
        for threshold in dashboard.POPULATION_THRESHOLDS
    )


def calendar_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five-year CAGR by calendar year and by row offset to show the effect of year gaps."""
    return trends.calendar_cagr(Dataset(spark, data_dir).consumption)


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's five-year change into population and per-capita effects."""
    return trends.growth_decomposition(Dataset(spark, data_dir).per_person)


def missing_population_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled estimates for the country-years whose population is missing or zero."""
    dataset = Dataset(spark, data_dir)
    return trends.missing_population_estimates(dataset.consumption, dataset.population)


def import_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import-to-consumption ratios for each country and year."""
    return trends.import_dependence(Dataset(spark, data_dir).coffee)


def supply_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top two producers' share of each year's production."""
    return trends.supply_concentration(Dataset(spark, data_dir).consumption)


def continent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-capita consumption by year and continent."""
    return trends.continent_trend(Dataset(spark, data_dir).per_person)


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of per-capita consumption as a benchmark robust to outliers."""
    return trends.estimate_per_capita_quantiles(Dataset(spark, data_dir).per_person)


def consumption_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's long-run growth rate to its full history rather than two endpoints."""
    return trends.consumption_trend_fit(Dataset(spark, data_dir).consumption)
