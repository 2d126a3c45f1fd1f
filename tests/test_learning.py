"""Tests for the ML models: holdout accuracy, absence of data leakage, and reproducibility."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.learning import forecast, name_matcher, segments
from marketpanel.operators.resolution import build_crosswalk
from marketpanel.plans import star
from marketpanel.queries import learning
from marketpanel.queries.dataset import Dataset
from marketpanel.sources import tables
from tests.support import (
    SPECIFICATIONS,
    assert_equals_sql,
    assert_rows,
    create_df,
    collect_sorted_rows,
)


def test_matcher_returns_row_for_every_mapped_name(spark, data_dir, sample_dir):
    matches_df = learning.learned_name_matcher(spark, str(data_dir))
    mapped_sql = f"""SELECT source_name, iso3 AS curated_iso3
                 FROM ({SPECIFICATIONS["resolve_countries"]}) WHERE status = 'override'"""
    assert_equals_sql(
        matches_df.select("source_name", "curated_iso3"), data_dir, mapped_sql
    )
    rows = matches_df.collect()
    for row in rows:
        assert (
            row.confidence is None
            if row.suggested_iso3 is None
            else 0 <= row.confidence <= 1
        )
    if data_dir == sample_dir:
        assert np.mean([row.suggested_iso3 == row.curated_iso3 for row in rows]) >= 0.85


def test_override_rule_does_not_leak_into_its_own_suggestion(spark, sample_dir):
    dataset = Dataset(spark, str(sample_dir))

    def collect_suggestions(resolution_df):
        matches_df = name_matcher.cross_validated_matches(
            resolution_df, dataset.table(tables.REGISTER)
        )
        return collect_sorted_rows(matches_df.dropna().drop("curated_iso3"))

    baseline_row = collect_suggestions(dataset.resolution)[0]
    mislabeled_iso3 = F.when(
        F.col("source_name") == baseline_row[0], "WRONG"
    ).otherwise(F.col("iso3"))
    assert baseline_row in collect_suggestions(
        dataset.resolution.withColumn("iso3", mislabeled_iso3).repartition(3)
    )


def test_matcher_recovers_mappings_for_removed_rules(spark, sample_dir):
    sources = Dataset(spark, str(sample_dir)).coffee_sources
    curated_keys = dict(
        collect_sorted_rows(build_crosswalk(star.resolve_names(sources)))
    )
    reduced_sources = replace(sources, rules=sources.rules.filter("source_name < 'M'"))
    suggestions_df = name_matcher.propose_matches(
        star.resolve_names(reduced_sources), sources.register
    )
    is_correct = [
        key == curated_keys[name]
        for name, key, _ in suggestions_df.collect()
        if name in curated_keys
    ]
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.85


def test_any_register_key_can_be_suggested(spark):
    # A later line reassigns OLD's label to NEW, and CYR's label has no Latin letters.
    register_rows = [
        (1, "OLD", "Bormelia"),
        (2, "NEW", "Bormelia"),
        (3, "CYR", "Шецария"),
    ]
    register_rows += [
        (4, "FAR", "Kastrovenian Highlands"),
        (5, "TTL", "Grand Principality of Ud"),
    ]
    register_df = create_df(
        spark, "line_no long, iso3 string, country_name string", register_rows
    )
    expected_keys = {
        "Bormelia (North)": "OLD",
        "Шецарея": "CYR",
        "Kastrov Highlands": "FAR",
        "Ud": "TTL",
    }
    resolution_rows = [
        ("Bormelia", "exact", "NEW"),
        *((name, "unresolved") for name in expected_keys),
    ]
    resolution_df = create_df(
        spark, "source_name string, status string, iso3 string", resolution_rows
    )
    suggestions_df = name_matcher.propose_matches(resolution_df, register_df)
    assert dict(collect_sorted_rows(suggestions_df.drop("confidence"))) == expected_keys


def test_suggestions_include_every_unresolved_name(spark, odd_dir):
    unresolved_sql = (
        f"SELECT source_name FROM ({SPECIFICATIONS['unresolved_names_gate']})"
    )
    suggestions_df = learning.learned_suggestions(spark, str(odd_dir))
    assert_equals_sql(suggestions_df.select("source_name"), odd_dir, unresolved_sql)


def test_forecasts_cover_the_last_five_years(spark, data_dir, sample_dir):
    forecasts_df = learning.consumption_forecast(spark, str(data_dir))
    expected_sql = f"""
        WITH facts AS ({SPECIFICATIONS["market_growth"]})
        SELECT iso3, later.year AS market_year,
               base.consumption AS base_kg, later.consumption AS actual_kg
        FROM facts base JOIN facts later USING (iso3)
        WHERE base.year = (SELECT max(year) - 5 FROM facts) AND later.year > base.year
          AND base_kg > 0 AND actual_kg > 0"""
    assert_equals_sql(forecasts_df.drop("forecast_kg"), data_dir, expected_sql)
    assert all(0 <= row.forecast_kg < math.inf for row in forecasts_df.collect())
    if data_dir == sample_dir:
        error_exprs = (
            f"median(abs({prediction_col} / actual_kg - 1))"
            for prediction_col in ("forecast_kg", "base_kg")
        )
        model_error, naive_error = forecasts_df.selectExpr(*error_exprs).first()
        assert model_error <= 0.5 * naive_error


def test_holdout_years_do_not_leak_into_forecast(spark, sample_dir):
    per_capita_df = Dataset(spark, str(sample_dir)).per_person
    perturbed_df = per_capita_df.withColumns(
        {
            column: F.expr(f"{column} * if(year > 2020, 3, 1)")
            for column in ("domestic_consumption_kg", "population")
        }
    )
    baseline_rows = collect_sorted_rows(
        forecast.backtest_forecasts(per_capita_df).drop("actual_kg")
    )
    assert (
        collect_sorted_rows(
            forecast.backtest_forecasts(perturbed_df.repartition(5)).drop("actual_kg")
        )
        == baseline_rows
    )


def test_forecast_is_robust_to_unit_error_in_base_year(spark):
    rows = [
        ("AAA", 2000 + n, 100 * 1.02**n * (60 if n == 15 else 1), 1000)
        for n in range(21)
    ]
    panel_df = create_df(
        spark,
        "iso3 string, year int, domestic_consumption_kg double, population int",
        rows,
    )
    for row in forecast.backtest_forecasts(panel_df).collect():
        assert row.forecast_kg == pytest.approx(row.actual_kg, rel=0.1)


def test_forecast_preserves_trend_of_high_growth_outlier(spark):
    growth_factors = {"FAST": 1.2} | {f"S{n}": 1 + n / 500 for n in range(20)}
    rows = [
        (key, 2000 + n, 100 * factor**n, 1000)
        for key, factor in growth_factors.items()
        for n in range(21)
    ]
    panel_df = create_df(
        spark,
        "iso3 string, year int, domestic_consumption_kg double, population int",
        rows,
    )
    for row in forecast.backtest_forecasts(panel_df).collect():
        assert row.forecast_kg == pytest.approx(row.actual_kg, rel=0.1)


def test_clustering_converges_to_compact_segments(spark, data_dir, sample_dir):
    segments_df = learning.market_segments(spark, str(data_dir))
    z_scores_sql = f"""
        SELECT iso3, (x - avg(x) OVER ()) / stddev_pop(x) OVER () AS level_z,
               (y - avg(y) OVER ()) / stddev_pop(y) OVER () AS growth_z
        FROM (SELECT iso3, kg_per_capita AS x, per_capita_growth_5y AS y
              FROM ({SPECIFICATIONS["market_landscape"]}) WHERE x IS NOT NULL)"""
    assert_equals_sql(segments_df.drop("segment"), data_dir, z_scores_sql)
    if not (rows := collect_sorted_rows(segments_df)):
        return
    points = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[np.arange(len(points)), labels]
    assert (
        squared_distances.min(axis=1) < assigned_squared_distances
    ).sum() <= math.ceil(0.02 * len(points))
    if data_dir == sample_dir:
        assert assigned_squared_distances.sum() <= 0.5 * (points**2).sum()
        assert_rows(learning.market_segments(spark, str(data_dir)), rows)


def test_fewer_distinct_points_than_segments(spark):
    rows = [
        ("AAA", 0.1, 1.0),
        ("BBB", 0.1, 1.0),
        ("CCC", 0.1, 3.0),
        ("DDD", 0.1, 3.0),
        ("EEE", None, 9.0),
    ]
    landscape_df = create_df(
        spark, "iso3 string, kg_per_capita double, per_capita_growth_5y double", rows
    )
    assert_rows(
        segments.market_segments(landscape_df),
        [
            ("AAA", 0.0, -1.0, 0),
            ("BBB", 0.0, -1.0, 0),
            ("CCC", 0.0, 1.0, 1),
            ("DDD", 0.0, 1.0, 1),
        ],
    )
