"""Dashboard queries over the marts: chart data and parameterized SQL."""

import re
from typing import Any

from pyspark.sql import DataFrame

from marketpanel import model
from marketpanel.functions.measures import scale_round
from marketpanel.sources.warehouse import WarehouseSnapshot

POPULATION_THRESHOLDS = (5_000_000, 20_000_000, 50_000_000, 100_000_000)
LANDSCAPE_MIN_POPULATION = 5_000_000
TREND_START_YEAR = 1990
KG_PER_MILLION_TONNES = 1_000_000_000

MARKETS_BY_MIN_POPULATION_SQL = """
    SELECT bigint(:min_population) AS min_population, iso3, card.country_name, card.continent,
           card.population, market_size_kg, kg_per_capita, size_score, growth_score,
           population_score, per_capita_growth_5y
    FROM marts.market_scorecard AS card LEFT JOIN marts.per_capita_growth USING (iso3)
    WHERE card.population >= :min_population
"""

# Matches the layer prefix of a mart name. String literals and comments are captured so that the
# substitution leaves them unchanged.
_LAYER_PREFIX = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/)|(?<![\w.`])`?marts`?\s*\.\s*"""
    rf"(?=`?(?:{'|'.join(mart.short_name for mart in model.MARTS)})\b)",
    re.IGNORECASE | re.DOTALL,
)


def market_landscape(
    markets: DataFrame, population_threshold: int = LANDSCAPE_MIN_POPULATION
) -> DataFrame:
    """Return per-capita consumption and growth for markets above the population threshold.

    Markets with null growth are excluded.
    """
    metric_cols = ("kg_per_capita", "population", "per_capita_growth_5y")
    return (
        markets.filter(
            f"population > {population_threshold:d} AND per_capita_growth_5y IS NOT NULL"
        )
        .select("iso3", "country_name", "continent", *metric_cols)
        .withColumn("growth_pct", scale_round("per_capita_growth_5y", 1, multiply=100))
    )


def get_consumption_trend(
    global_trend: DataFrame, since: int = TREND_START_YEAR
) -> DataFrame:
    """Return world consumption in million tonnes, ordered by year."""
    million_tonnes = scale_round(
        "world_consumption_kg", 2, divide=KG_PER_MILLION_TONNES
    )
    return (
        global_trend.filter(f"year >= {since:d}")
        .select("year", "world_consumption_kg")
        .withColumn("million_tonnes", million_tonnes)
        .orderBy("year")
    )


class MartReader:
    """Runs SQL against the marts of one snapshot, referenced as ``marts.<name>`` or ``<name>``.

    The marts are registered as temporary views in a dedicated session. This isolates readers of
    different warehouses or snapshots from each other and leaves the shared catalog unchanged.
    """

    def __init__(self, snapshot: WarehouseSnapshot):
        self._spark = snapshot.spark.newSession()
        for mart in filter(snapshot.has, model.MARTS):
            snapshot.read(mart, spark=self._spark).createTempView(mart.short_name)

    def query(self, sql: str, **parameters: Any) -> DataFrame:
        """Run ``sql``, binding each ``:name`` marker to its value in ``parameters``.

        Query errors propagate, so callers cannot mistake a failure for an empty result.
        """
        return self._spark.sql(_LAYER_PREFIX.sub(r"\1", sql), args=parameters)
