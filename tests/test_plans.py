"""Tests for physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from marketpanel.operators.joins import lookup_join, repartition_by_key
from marketpanel.queries.catalog import discover_jobs
from tests.support import settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "per_capita_growth",
        "rank_by_strategy",
        "undominated_markets",
        "confusable_labels",
        "suggest_overrides_by_words",
        "approx_similar_labels",
        "malformed_export_lines",
        "row_accounting",
        "run_assertion_suite",
        "trace_names_to_ranking",
    ],
)
def test_plans_have_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, odd_dir, name, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with settings(spark, NO_BROADCAST):
        final_plan = get_executed_plan(discover_jobs()[name](spark, str(odd_dir)))
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython|InPandas", "".join([*plans, final_plan])
    )


def test_mart_pushes_down_filters_and_prunes_unused_columns(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(discover_jobs()["market_growth"](spark, str(odd_dir)))
    assert re.search(r"PushedFilters: \[[^\n]*In\(attribute_description", plan)
    assert not re.search("geo_shape|unit_description|note|= Imports", plan)


@pytest.mark.parametrize(
    "name", ["consumption_per_capita", "market_growth", "global_trend"]
)
def test_mart_scans_observations_once(spark, odd_dir, name):
    plan = get_executed_plan(discover_jobs()[name](spark, str(odd_dir)))
    assert len(re.findall(r"FileScan[^\]]*market_year", plan)) == 1


def test_mart_scans_population_once(spark, odd_dir):
    plan = get_executed_plan(
        discover_jobs()["consumption_per_capita"](spark, str(odd_dir))
    )
    assert len(re.findall(r"FileScan[^\]]*y[0-9]{4}#", plan)) == 1


def test_market_ranking_avoids_self_join(spark, odd_dir):
    assert "Join" not in get_executed_plan(
        discover_jobs()["rank_markets"](spark, str(odd_dir))
    )


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_executed_plan(discover_jobs()["rank_history"](spark, str(odd_dir)))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_join_splits_skewed_key_when_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST | skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_repartition_by_key_is_not_coalesced_by_aqe(spark):
    keys = spark.range(100).selectExpr("string(id) AS key").distinct()
    assert (
        repartition_by_key(
            keys.selectExpr("xxhash64(key) AS id"), "id"
        ).rdd.getNumPartitions()
        >= 8
    )
