"""Tests that loads and refreshes avoid redundant scans, shuffles and recomputation."""

import re
from datetime import datetime
from decimal import Decimal

from marketpanel import model
from marketpanel.plans import load, marts, revisions, star
from marketpanel.sources import tables
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    settings,
    count_shuffle_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DOMESTIC_CONSUMPTION = "Domestic Consumption"


def test_only_names_that_share_a_key_are_shuffled_twice(spark):
    names = spark.range(0, 101, 1, 2).selectExpr(
        "string(id) AS source_name", "string(id % 100) AS iso3", "'exact' AS status"
    )
    measures_df = names.selectExpr(
        "source_name",
        "explode(sequence(1960, 2019)) AS market_year",
        *(
            f"CAST(source_name AS {model.QUANTITY_TYPE}) AS {name}"
            for name in model.MEASURES.values()
        ),
    )
    countries = spark.range(0, 99, 1, 2).selectExpr("string(id) AS iso3")
    with settings(spark, NO_BROADCAST):
        facts = star.build_staged_coffee_candidates(measures_df, names, countries)
        assert count_shuffle_rows(facts) < 1.5 * 101 * 60
    assert_rows(
        facts.select("iso3", "market_year", "imports_kg", "reason"),
        [
            (str(key), year, key or 100, "unknown_country" if key == 99 else None)
            for key in range(100)
            for year in range(1960, 2020)
        ],
    )


def test_load_scans_population_values_once(spark, tmp_path):
    path = str(tmp_path / "population")
    wide_df = create_df(
        spark, "country_code string, y2020 long", [("A", 1), ("B", 2), ("B", 2)]
    )
    wide_df.write.parquet(path)
    ddl = "source_name string, iso3 string, status string"
    names = create_df(spark, ddl, [(code, code, "exact") for code in "AB"])
    population_df = tables.parse_population_lines(spark.read.parquet(path))
    with settings(spark, NO_BROADCAST):
        candidates_df = star.build_population_candidates(population_df, names, names)
        assert_rows(
            candidates_df,
            [
                ("A", 2020, 1, 1, None),
                ("B", 2020, 2, 1, None),
                ("B", 2020, 2, 1, "spare_copy"),
            ],
        )
    plan, *_ = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")
    )
    assert len(re.findall(r"FileScan[^\]]*y2020#", plan)) == 1


def test_consumption_per_capita_is_recomputed_for_revised_years_only(
    spark, warehouse, monkeypatch
):
    schema = "country_name string, market_year int, attribute_description string, value decimal(24,4)"
    years = range(2020, 2024)
    wide_df = create_df(
        spark, "country_code string, y2020 long, y2021 long", [("A", 1000, 1000)]
    )
    sources = star.Sources(
        create_df(
            spark,
            schema,
            [("Alba", year, DOMESTIC_CONSUMPTION, Decimal(1)) for year in years],
        ),
        create_df(spark, f"line_no long, {model.DIM_COUNTRY.ddl}", [(1, "A", "Alba")]),
        create_df(
            spark, "line_no long, source_name string, iso3 string, action string", []
        ),
        tables.parse_population_lines(wide_df),
    )
    load.rebuild(warehouse, sources)
    recomputed_keys = []
    original_compute = marts.consumption_per_capita

    def compute_spy(coffee, population):
        recomputed_keys.extend(
            collect_sorted_rows(coffee.select(*model.FACT_COFFEE.key))
        )
        return original_compute(coffee, population)

    monkeypatch.setattr(marts, "consumption_per_capita", compute_spy)
    published_at = datetime(2025, 1, 1)
    feed = create_df(
        spark,
        model.APPLIED_REVISIONS.ddl,
        [
            ("Alba", 2021, DOMESTIC_CONSUMPTION, 1, published_at, Decimal(2)),
            ("Alba", 2022, DOMESTIC_CONSUMPTION, 2, published_at, Decimal(-1)),
        ],
    )
    revisions.publish_revisions(
        warehouse, feed, sources.register, sources.rules, sources.population
    )
    assert recomputed_keys == [("A", 2021)]
    assert_rows(
        warehouse.read(model.CONSUMPTION_PER_CAPITA).select("year", "kg_per_capita"),
        [(2020, 60.0), (2021, 120.0), (2023, None)],
    )
