"""Growth, supply and regional analyses that supplement the five marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.measures import cagr, per_capita, ratio
from marketpanel.functions.sql import exprs
from marketpanel.operators.ordering import top_k
from marketpanel.operators.panel import (
    lag_rows,
    latest_per_entity,
    value_at_offset,
    with_series,
)
from marketpanel.plans import marts
from marketpanel.runtime.scratch import materialize

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}

# The relative rank error of approx_percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def calendar_cagr(coffee: DataFrame) -> DataFrame:
    """Compute CAGR over five calendar years, alongside the five-row CAGR and its span in years."""
    lagged_cols = {
        "base_consumption": value_at_offset("consumption", model.HORIZON_YEARS),
        "row_year": lag_rows("year", model.HORIZON_YEARS),
    }
    return (
        marts.with_row_offset_cagr(
            marts.select_consumption_series(coffee).withColumns(lagged_cols),
            "consumption",
        )
        .withColumn(
            "calendar_cagr",
            cagr("consumption", "base_consumption", model.HORIZON_YEARS),
        )
        .selectExpr(
            "iso3",
            "year",
            "consumption",
            "base_consumption",
            "calendar_cagr",
            "cagr_5y AS row_cagr",
            "year - row_year AS row_span",
        )
    )


def growth_decomposition(per_capita_df: DataFrame) -> DataFrame:
    """Decompose each market's latest five-year change into population and per-capita effects."""
    metrics_struct = "struct(domestic_consumption_kg AS kg, population, kg_per_capita)"
    non_null_rows = per_capita_df.filter("kg_per_capita IS NOT NULL")
    return (
        latest_per_entity(
            non_null_rows.withColumn(
                "base", value_at_offset(metrics_struct, model.HORIZON_YEARS)
            )
        )
        .filter("base IS NOT NULL")
        .selectExpr(
            "iso3",
            "year",
            "domestic_consumption_kg - base.kg AS change_kg",
            "(population - base.population) * base.kg_per_capita AS population_effect_kg",
            "(kg_per_capita - base.kg_per_capita) * population AS adoption_effect_kg",
        )
    )


def missing_population_estimates(
    coffee: DataFrame, population_series: DataFrame
) -> DataFrame:
    """Return forward-filled estimates for the fact rows whose population is missing or zero."""
    earlier_years = (
        "map_keys(map_filter(series, (known, people) -> known < year AND people > 0))"
    )
    return (
        with_series(marts.select_consumption_series(coffee), population_series)
        .selectExpr("*", "coalesce(try_element_at(series, year), 0) = 0 AS is_lacking")
        .selectExpr(
            "*", f"if(is_lacking, array_max({earlier_years}), NULL) AS population_year"
        )
        .selectExpr(
            "* EXCEPT (series)",
            "try_element_at(series, population_year) known_population",
        )
        .selectExpr("*", "year = max(year) OVER (PARTITION BY iso3) AS is_latest")
        .filter("is_lacking")
        .withColumn(
            "estimated_kg_per_capita", per_capita("consumption", "known_population")
        )
        .select(
            "iso3",
            "year",
            "population_year",
            "known_population",
            "estimated_kg_per_capita",
            "is_latest",
        )
    )


def import_dependence(coffee: DataFrame) -> DataFrame:
    """Divide gross and net imports by consumption (negative for exporters, above 1 for transit hubs)."""
    ratios = {
        "import_ratio": ratio("imports_kg", "domestic_consumption_kg"),
        "net_import_ratio": ratio("net_imports_kg", "domestic_consumption_kg"),
    }
    return (
        coffee.selectExpr("*", "imports_kg - exports_kg AS net_imports_kg")
        .withColumns(ratios)
        .select("iso3", "market_year", "net_imports_kg", *ratios)
    )


def supply_concentration(coffee: DataFrame) -> DataFrame:
    """Compute the top two producers' share and the Herfindahl-Hirschman index for each year."""
    producers = materialize(
        coffee.filter("production_kg > 0").selectExpr(
            "iso3", "market_year", "production_kg AS kg"
        )
    )
    totals = producers.groupBy("market_year").agg(
        *exprs(
            "count(*) AS producer_count",
            "sum(kg) AS total",
            "sum(pow(kg, 2)) AS squares",
        )
    )
    top_producers = (
        top_k(producers, [F.desc("kg"), "iso3"], 2, by=["market_year"])
        .groupBy("market_year")
        .agg(
            *exprs(
                "max(if(rank = 1, iso3, NULL)) AS first_iso3",
                "max(if(rank = 2, iso3, NULL)) AS second_iso3",
                "sum(kg) AS top2",
            )
        )
    )
    return totals.join(top_producers, "market_year").selectExpr(
        "market_year",
        "producer_count",
        "total AS world_production_kg",
        "first_iso3",
        "second_iso3",
        "double(top2) / double(total) AS top2_share",
        "least(squares / pow(total, 2), 1) AS concentration",
    )


def continent_trend(per_capita_df: DataFrame) -> DataFrame:
    """Compute total consumption, world share and per-capita consumption by year and continent.

    The per-capita figure only includes countries whose consumption and population are both known.
    """
    non_null_filter = "FILTER (WHERE kg_per_capita IS NOT NULL)"
    ratios = {
        "world_share": ratio("consumption_kg", "world_kg"),
        "kg_per_capita": per_capita("measured_kg", "measured_population"),
    }
    return (
        per_capita_df.groupBy("year", "continent")
        .agg(
            *exprs(
                "count(*) AS country_count",
                "sum(domestic_consumption_kg) AS consumption_kg",
                f"sum(domestic_consumption_kg) {non_null_filter} AS measured_kg",
                f"sum(CAST(population AS decimal(19))) {non_null_filter} AS measured_population",
            )
        )
        .selectExpr("*", "sum(consumption_kg) OVER (PARTITION BY year) AS world_kg")
        .withColumns(ratios)
        .select("year", "continent", "country_count", "consumption_kg", *ratios)
    )


def estimate_per_capita_quantiles(per_capita_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of per-capita consumption by year, using mergeable sketches."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_expr = f"approx_percentile(kg_per_capita, array({probabilities}), {QUANTILE_ACCURACY}) AS found"
    return (
        per_capita_df.filter("kg_per_capita IS NOT NULL")
        .groupBy("year")
        .agg(*exprs("count(*) AS country_count", quantiles_expr))
        .selectExpr(
            "* EXCEPT (found)",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def consumption_trend_fit(coffee: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a log-linear regression to each country's full history and project five years ahead."""
    return (
        coffee.filter("domestic_consumption_kg > 0")
        .selectExpr(
            "iso3", "market_year AS year", "ln(domestic_consumption_kg) AS level"
        )
        .groupBy("iso3")
        .agg(
            *exprs(
                "count(*) AS year_count",
                "max(year) AS last_year",
                "regr_slope(level, year) AS slope",
                "avg(level) AS mean_level",
                "avg(year) AS mean_year",
            )
        )
        .filter(f"year_count >= {min_years:d}")
        .selectExpr(
            "iso3",
            "year_count",
            "last_year",
            "exp(slope) AS growth_factor",
            f"exp(mean_level + slope * (last_year + {model.HORIZON_YEARS} - mean_year)) AS projected_kg",
        )
    )
