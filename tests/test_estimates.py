"""Tests comparing approximate jobs with exact results."""

import math

import pytest

from marketpanel.plans import profile, trends
from marketpanel.queries import markets, names, profiling
from marketpanel.sources import tables
from tests.support import SPECIFICATIONS, collect_sorted_rows, fetch_sql_rows


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT attribute_description, count(*), count(DISTINCT country_name),
               count(DISTINCT market_year || ' ' || country_name)
        FROM coffee_observations GROUP BY ALL"""
    exact_counts = {
        attribute: counts for attribute, *counts in fetch_sql_rows(data_dir, exact_sql)
    }
    estimates = profiling.approx_source_profile(spark, str(data_dir)).collect()
    assert len(estimates) == len(exact_counts)
    for attribute, row_count, *distinct_counts in estimates:
        assert row_count == exact_counts[attribute][0]
        assert distinct_counts == pytest.approx(
            exact_counts[attribute][1:], rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark, data_root):
    observations_df = tables.read_source(
        spark, str(data_root / "sf0.1"), tables.OBSERVATIONS
    )
    baseline_coverage_df = profile.estimate_coverage(observations_df.coalesce(1))
    duplicated_coverage_df = profile.estimate_coverage(
        observations_df.union(observations_df).repartition(5)
    )
    assert collect_sorted_rows(
        baseline_coverage_df.drop("row_count")
    ) == collect_sorted_rows(duplicated_coverage_df.drop("row_count"))


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact_sql = f"""
        SELECT year, list(kg_per_capita ORDER BY kg_per_capita)
        FROM ({SPECIFICATIONS["consumption_per_capita"]})
        WHERE kg_per_capita IS NOT NULL GROUP BY year"""
    values_by_year = dict(fetch_sql_rows(data_dir, exact_sql))
    estimates = markets.approx_per_capita_quantiles(spark, str(data_dir)).collect()
    assert len(estimates) == len(values_by_year)
    for row in estimates:
        values = values_by_year[row.year]
        count = row.country_count
        assert count == len(values)
        for name, probability in trends.QUANTILES.items():
            lower_bound = values[max(math.floor((probability - 0.01) * count), 1) - 1]
            upper_bound = values[
                min(math.ceil((probability + 0.01) * count), count) - 1
            ]
            assert lower_bound * (1 - 1e-9) <= row[name] <= upper_bound * (1 + 1e-9)


def test_similar_labels_have_no_false_positives_and_high_recall(spark, data_dir):
    exact_pairs = set(fetch_sql_rows(data_dir, SPECIFICATIONS["all_similar_labels"]))
    approx_pairs = collect_sorted_rows(
        names.approx_similar_labels(spark, str(data_dir))
    )
    assert (
        len(approx_pairs) == len(set(approx_pairs)) and set(approx_pairs) <= exact_pairs
    )
    assert len(exact_pairs) - len(approx_pairs) <= math.ceil(0.05 * len(exact_pairs))
