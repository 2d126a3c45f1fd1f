"""Tests for primary key checks on a skewed table too large to aggregate in a single task."""

import re

import pytest

from marketpanel.operators.constraints import check_primary_key
from tests.support import assert_rows, count_shuffle_rows
from tests.test_plans import get_executed_plan


@pytest.fixture
def broken_keys(spark):
    shop_expr = "CASE WHEN id < 600000 THEN -1 WHEN id < 1200000 THEN NULL ELSE least(id, 1499997) END"
    sales_df = spark.range(0, 1_500_000, 1, 2).selectExpr(
        f"{shop_expr} AS shop", "if(id = 1300000, NULL, 2020) AS year"
    )
    return check_primary_key(sales_df, ["shop", "year"])


def test_rare_keys_are_repartitioned_before_aggregation(broken_keys):
    assert re.search(
        r"partial_count.*\n.*Exchange.*REPARTITION_BY_NUM",
        get_executed_plan(broken_keys),
    )


def test_hot_keys_are_aggregated_before_shuffle(broken_keys):
    assert count_shuffle_rows(broken_keys) == 300_000 + 3


def test_rare_and_hot_keys_are_counted_exactly(broken_keys):
    hot_key_violations = [
        (-1, 2020, "repeated", 600_000),
        (None, 2020, "null_key", 600_000),
    ]
    rare_key_violations = [
        (1_499_997, 2020, "repeated", 3),
        (1_300_000, None, "null_key", 1),
    ]
    assert_rows(broken_keys, hot_key_violations + rare_key_violations)
