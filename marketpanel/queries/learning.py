"""Jobs that train a model on the source data and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.learning import forecast, name_matcher, segments
from marketpanel.queries import markets
from marketpanel.queries.dataset import Dataset
from marketpanel.sources.tables import REGISTER


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each curated mapping with the name matcher's cross-validated prediction."""
    dataset = Dataset(spark, data_dir)
    return name_matcher.cross_validated_matches(
        dataset.resolution, dataset.table(REGISTER)
    )


def learned_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a country key for each unresolved name using the trained matcher."""
    dataset = Dataset(spark, data_dir)
    return name_matcher.propose_matches(dataset.resolution, dataset.table(REGISTER))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the market landscape into four segments by per-capita consumption and its growth."""
    return segments.market_segments(markets.market_landscape(spark, data_dir))


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts for the last five years against actuals, training on earlier years."""
    return forecast.backtest_forecasts(Dataset(spark, data_dir).per_person)
