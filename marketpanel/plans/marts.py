"""Transformations that derive the five marts from the star schema.

Two terms are defined differently across the marts, which matters when a series has gaps:

* "Five years ago" is five *rows* back for consumption growth, but five *calendar years* back for
  per-capita growth.
* "Latest" is a country's last fact year in the scorecard, even if its values are null, but its
  last year with non-null per-capita consumption in the per-capita growth mart.
"""

from pyspark.sql import DataFrame

from marketpanel import model
from marketpanel.functions.measures import cagr, per_capita, total_growth
from marketpanel.operators.panel import (
    align_periods,
    lag_rows,
    last_known,
    period_totals,
    value_at_offset,
)
from marketpanel.operators.scoring import add_minmax_scores

SCORECARD_SCORES = {
    "size_score": "market_size_kg",
    "growth_score": "coalesce(cagr_5y, 0)",
    "population_score": "population",
}


def consumption_per_capita(coffee: DataFrame, population: DataFrame) -> DataFrame:
    """Compute kilograms per capita for each fact row, treating market years as calendar years.

    ``coffee`` is the fact table joined to the country dimension.
    """
    country_cols = ("iso3", "country_name", "continent")
    consumption = coffee.selectExpr(
        *country_cols, "market_year AS year", "domestic_consumption_kg"
    )
    return (
        align_periods(consumption, population, "population")
        .withColumn("kg_per_capita", per_capita("domestic_consumption_kg"))
        .select(*model.CONSUMPTION_PER_CAPITA.columns)
    )


def with_row_offset_cagr(panel: DataFrame, consumption: str) -> DataFrame:
    """Add consumption lagged by five reported years (rows) and the CAGR over that period."""
    lagged = panel.withColumn(
        "consumption_5y_ago", lag_rows(consumption, model.HORIZON_YEARS)
    )
    return lagged.withColumn(
        "cagr_5y", cagr(consumption, "consumption_5y_ago", model.HORIZON_YEARS)
    )


def select_consumption_series(coffee: DataFrame) -> DataFrame:
    return coffee.selectExpr(
        "iso3", "market_year AS year", "domestic_consumption_kg AS consumption"
    )


def market_growth(coffee: DataFrame) -> DataFrame:
    """Compute the consumption CAGR over five reported years for each fact row."""
    return with_row_offset_cagr(select_consumption_series(coffee), "consumption")


def global_trend(coffee: DataFrame) -> DataFrame:
    """Aggregate world consumption and production by year."""
    totals = {
        "world_consumption_kg": "domestic_consumption_kg",
        "world_production_kg": "production_kg",
    }
    return period_totals(
        coffee.withColumnRenamed("market_year", "year"), "year", totals
    )


def build_yearly_metrics(per_capita_df: DataFrame) -> DataFrame:
    """Compute point-in-time metrics for each country and year, without using later years' values.

    Each row is valid from ``latest_year`` until ``next_year`` and has all inputs for the scorecard
    and per-capita growth marts. This takes one sort by country and year, and no self-joins.
    """
    measurement_expr = """if(kg_per_capita IS NULL, NULL, struct(
        population AS measured_population, earlier AS per_capita_5y_ago,
        kg_per_capita AS per_capita_now))"""
    return (
        with_row_offset_cagr(per_capita_df, "domestic_consumption_kg")
        .withColumn("earlier", value_at_offset("kg_per_capita", model.HORIZON_YEARS))
        .withColumns(
            {
                "measured": last_known(measurement_expr),
                "next_year": lag_rows("year", -1),
            }
        )
        .selectExpr(
            "iso3",
            "country_name",
            "continent",
            "year AS latest_year",
            "next_year",
            "domestic_consumption_kg AS market_size_kg",
            "kg_per_capita",
            "population",
            "cagr_5y",
            "measured.*",
        )
        .withColumn(
            "per_capita_growth_5y", total_growth("per_capita_now", "per_capita_5y_ago")
        )
    )


def get_latest_metrics(per_capita_df: DataFrame) -> DataFrame:
    """Return the latest metrics per country. Callers materialize the result, as it is reused."""
    return (
        build_yearly_metrics(per_capita_df)
        .filter("next_year IS NULL")
        .drop("next_year")
    )


def market_scorecard(latest_metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Score each country's latest size, growth and population, min-max scaled across countries."""
    scored = add_minmax_scores(latest_metrics, SCORECARD_SCORES)
    return scored.select(*model.MARKET_SCORECARD.columns, *extra_cols)


def per_capita_growth(latest_metrics: DataFrame) -> DataFrame:
    """Return each country's latest non-null per-capita consumption and its five-year growth.

    The growth period is measured in calendar years.
    """
    return (
        latest_metrics.filter("per_capita_now IS NOT NULL")
        .drop("population")
        .withColumnRenamed("measured_population", "population")
        .select(*model.PER_CAPITA_GROWTH.columns)
    )
