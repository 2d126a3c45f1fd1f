"""Forecast consumption with a pooled regression over all markets' histories.

Each market-year is a forecast *origin* with backward-looking features only, and each of the
following five years is a training example. Pooling lets a market with a short history fall back on
the cross-market trend and on its own population growth.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from marketpanel import model
from marketpanel.learning.linear import fit_linear
from marketpanel.runtime.scratch import materialize

TREND_YEARS = 20
RECENT_ROW_COUNT = 5

# Cauchy loss scale, in natural log units: the loss is roughly quadratic below it, logarithmic above.
ERROR_SCALE = 0.1
REWEIGHTING_ITERATIONS = 3

# Predictors of the change in log consumption over a horizon of ``ahead`` years.
FEATURES = {
    "own_trend": "ahead * trust * rate",
    "common_trend": "ahead * (1 - trust)",
    "population_trend": "ahead * (1 - trust) * population_rate",
    "drift": "double(ahead)",
    "pull_to_trend": "trend_level - start",
}


def forecast_consumption(history: DataFrame, origin_year: int) -> DataFrame:
    """Predict ``forecast_kg`` for the five years after ``origin_year``.

    Only markets with positive consumption in that year are forecast. ``history`` must have
    ``iso3``, ``year``, ``kg`` and ``population``. Rows after ``origin_year`` are ignored.
    """
    origins = materialize(
        _build_origin_features(history.filter(f"kg > 0 AND year <= {origin_year:d}"))
    )
    feature_exprs = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    training_df = (
        origins.selectExpr("*", "inline(future)")
        .selectExpr("*", "later_year - year AS ahead", "later_level - start AS change")
        .selectExpr("change", *feature_exprs)
    )
    # Iteratively reweighted least squares: outliers like unit errors are downweighted, not dropped.
    predicted_change = "own_trend"
    estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    for _ in range(0 if training_df.isEmpty() else REWEIGHTING_ITERATIONS):
        weight = f"1 / (1 + pow((change - {predicted_change}) / {ERROR_SCALE}, 2))"
        predicted_change = fit_linear(
            estimator, training_df, list(FEATURES), "change", weight
        )

    return (
        origins.filter(f"year = {origin_year}")
        .selectExpr("*", f"explode(sequence(1, {model.HORIZON_YEARS})) AS ahead")
        .selectExpr("*", *feature_exprs)
        .selectExpr(
            "iso3",
            "year + ahead AS market_year",
            "kg AS base_kg",
            f"exp(start + {predicted_change}) AS forecast_kg",
        )
    )


def backtest_forecasts(per_capita_df: DataFrame) -> DataFrame:
    """Hold out the last five years and join their forecasts to each positive ``actual_kg``."""
    history = materialize(
        per_capita_df.selectExpr(
            "iso3", "year", "domestic_consumption_kg AS kg", "population"
        )
    )
    cutoff = (
        history.selectExpr("max(year)").first()[0] or model.FIRST_YEAR
    ) - model.HORIZON_YEARS
    actuals = history.filter(f"kg > 0 AND year > {cutoff}").selectExpr(
        "iso3", "year AS market_year", "kg AS actual_kg"
    )
    return (
        forecast_consumption(history, cutoff)
        .join(actuals, ["iso3", "market_year"])
        .select("iso3", "market_year", "base_kg", "actual_kg", "forecast_kg")
    )


def _build_origin_features(history: DataFrame) -> DataFrame:
    """Build point-in-time features for each market-year, with target log levels in ``future``.

    ``rate`` is the market's median recent annual growth, which is robust to a single bad value. Its
    weight, ``trust``, increases with the number of years observed. The forecast baseline ``start``
    is the year's log level, or ``trend_level`` if the gap between them indicates a unit error.
    """
    window_spec = "PARTITION BY iso3 ORDER BY year"
    trend_window = f"OVER ({window_spec} RANGE {TREND_YEARS - 1} PRECEDING)"
    recent_window = f"OVER ({window_spec} ROWS {RECENT_ROW_COUNT - 1} PRECEDING)"
    future_window = f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {model.HORIZON_YEARS} FOLLOWING)"

    def annual_change_expr(column: str) -> str:
        year_gap = f"year - lag(year) OVER ({window_spec})"
        return f"({column} - lag({column}) OVER ({window_spec})) / ({year_gap}) AS {column}_step"

    def median_expr(values: str) -> str:
        low, high = (
            f"get(sort_array({values}), (size({values}) - {n}) div 2)" for n in (1, 0)
        )
        return f"({low} + {high}) / 2"

    # Project recent levels forward at the market's rate; their median estimates the current level.
    projected_levels = "transform(recent, r -> r.level + rate * (year - r.year))"
    start_expr = f"if(abs(level - trend_level) >= ln({model.SCALE_ERROR_FACTOR}), trend_level, level) AS start"
    return (
        history.selectExpr(
            "iso3", "year", "kg", "ln(kg) AS level", "ln(population) AS people"
        )
        .selectExpr("*", annual_change_expr("level"), annual_change_expr("people"))
        .selectExpr(
            "* EXCEPT (people, level_step, people_step)",
            f"collect_list(level_step) {trend_window} AS steps",
            f"collect_list(people_step) {trend_window} AS people_steps",
            f"collect_list(struct(year, level)) {recent_window} AS recent",
            f"collect_list(struct(year AS later_year, level AS later_level)) {future_window} AS future",
        )
        .selectExpr(
            "* EXCEPT (steps, people_steps)",
            f"coalesce({median_expr('steps')}, 0) AS rate",
            f"coalesce({median_expr('people_steps')}, 0) AS population_rate",
            "1 - 1 / (1 + size(steps)) AS trust",
        )
        .selectExpr(
            "* EXCEPT (recent)", f"{median_expr(projected_levels)} AS trend_level"
        )
        .selectExpr("* EXCEPT (level)", start_expr)
    )
