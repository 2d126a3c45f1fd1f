from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketpanel import model
from marketpanel.operators.constraints import CheckFailedError
from marketpanel.plans import load
from marketpanel.runtime.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import ConcurrentReleaseError, TableNotFound
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    count_shuffle_rows,
)

SALES = Table(
    "core.sales",
    {"shop": "string", "year": "int", "amount": "int"},
    key=("shop", "year"),
    partition="year",
    reject_columns={"reason": "string"},
)
SHOPS = Table("core.shops", {"shop": "string"}, key=("shop",))

INITIAL_SALES = [("a", 2020, 1), ("a", 2021, 2), ("b", 2021, 3)]


def create_sales_df(spark, *rows):
    return create_df(spark, SALES.rejects.ddl, rows)


def create_shops_df(spark, *names):
    return create_df(spark, SHOPS.ddl, zip(names))


@pytest.fixture
def stocked(spark, warehouse):
    with warehouse.release() as release:
        release.replace(SHOPS, create_shops_df(spark, "a", "b"))
        release.replace(
            SALES, create_sales_df(spark, *INITIAL_SALES, ("c", 2021, -1, "negative"))
        )
    return warehouse


def test_read_raises_before_create_and_returns_typed_empty_table_after(warehouse):
    with pytest.raises(TableNotFound):
        warehouse.read(SALES)
    with warehouse.release() as release:
        release.create(SALES)
    assert warehouse.read(SALES).dtypes == list(SALES.columns.items())
    assert warehouse.read(SALES).isEmpty()


def test_rejected_rows_are_quarantined(stocked):
    assert_rows(stocked.read(SALES), INITIAL_SALES)
    assert_rows(stocked.read(SALES.rejects), [("c", 2021, -1, "negative")])


def test_failed_write_commits_nothing_and_can_be_retried(spark, stocked):
    def reload_tables(amount_expr: str) -> None:
        sales_df = spark.range(0, 4000, 1, 4).selectExpr(
            "id shop", "2020 year", amount_expr, "NULL reason"
        )
        with stocked.release() as release:
            release.replace(SHOPS, create_shops_df(spark, "z"))
            assert collect_sorted_rows(stocked.read(SHOPS)) == [("a",), ("b",)]
            release.replace(SALES, sales_df)

    with pytest.raises(Exception, match="disk full"):
        reload_tables("if(id = 3999, raise_error('disk full'), 1) AS amount")
    assert_rows(stocked.read(SALES), INITIAL_SALES)
    reload_tables("1 AS amount")
    assert (stocked.read(SHOPS).count(), stocked.read(SALES).count()) == (1, 4000)


def test_upsert_moves_rows_between_valid_and_rejected_and_preserves_other_partitions(
    spark, stocked
):
    before = stocked.current()
    with stocked.release() as release:
        release.upsert(
            SALES,
            create_sales_df(
                spark, ("c", 2021, 5), ("b", 2021, -2, "negative"), ("a", 2022, 7)
            ),
        )
    after = stocked.current()
    assert_rows(after.read(SALES), [*INITIAL_SALES[:2], ("c", 2021, 5), ("a", 2022, 7)])
    assert_rows(after.read(SALES.rejects), [("b", 2021, -2, "negative")])
    assert after.folders(SALES, [2020]) == before.folders(SALES, [2020])
    assert_rows(before.read(SALES), INITIAL_SALES)
    superseded_df = spark.read.parquet(
        *after.superseded_folders(), recursiveFileLookup=True
    )
    old_files, new_files = (
        set(snapshot.read_with_rejects(SALES).inputFiles())
        for snapshot in (before, after)
    )
    assert set(superseded_df.inputFiles()) == old_files - new_files


def test_compaction_preserves_valid_and_rejected_rows(spark, stocked):
    with stocked.release() as release:
        release.append(
            SALES, create_sales_df(spark, ("d", 2021, 4), ("e", 2021, -5, "negative"))
        )
    before = stocked.current()
    with stocked.release() as release:
        release.compact(SALES, model.DIM_COUNTRY)
    for table in (SALES, SALES.rejects):
        assert len(stocked.current().folders(table)) < len(before.folders(table))
        assert collect_sorted_rows(stocked.read(table)) == collect_sorted_rows(
            before.read(table)
        )


def test_concurrent_releases_on_different_tables_both_commit(spark, stocked):
    with stocked.release() as outer_release, stocked.release() as inner_release:
        outer_release.append(SHOPS, create_shops_df(spark, "c"))
        inner_release.append(SALES, create_sales_df(spark, ("c", 2020, 9)))
        outer_release.notes["slow"], inner_release.notes["quick"] = 1, 2
    assert (stocked.read(SHOPS).count(), stocked.read(SALES).count()) == (3, 4)
    assert stocked.current().notes == {"slow": 1, "quick": 2}


def test_release_fails_when_input_table_is_modified_concurrently(spark, stocked):
    with pytest.raises(ConcurrentReleaseError, match=SALES.name):
        with stocked.release() as outer_release, stocked.release() as inner_release:
            outer_release.replace(SHOPS, outer_release.read(SALES))
            inner_release.truncate(SALES)
    assert stocked.read(SHOPS).count() == 2


def test_audit_detects_constraint_violations(spark, warehouse):
    rows_by_table = {
        model.DIM_COUNTRY: [("AAA", "Alba"), ("TOOLONG", "Longland")],
        model.FACT_COFFEE: [("AAA", 2020), ("AAA", 2020), ("ZZZ", 2020)],
        model.FACT_POPULATION: [("AAA", 2020, -1), ("AAA", None, 1)],
    }
    with warehouse.draft() as release:
        for table, rows in rows_by_table.items():
            release.replace(table, create_df(spark, table.rejects.ddl, rows))
    with pytest.raises(CheckFailedError) as exc_info:
        load.audit_core(release)
    assert collect_sorted_rows(exc_info.value.violations) == [
        ("core.dim_country", "TOOLONG", "iso3_too_long"),
        ("core.fact_coffee", "AAA", "repeated"),
        ("core.fact_coffee", "ZZZ", "unknown_country"),
        ("core.fact_population", "AAA", "negative_population"),
        ("core.fact_population", "AAA", "null_key"),
    ]


def test_audit_detects_countries_with_a_single_violation(spark, warehouse):
    rows_by_table = {
        model.DIM_COUNTRY: [(code, "Alba") for code in "ABCDEE"],
        model.FACT_COFFEE: [
            ("A", 1960),
            ("A", 2024),
            ("B", 1983),
            ("B", 1983),
            (None, 2020),
        ],
        model.FACT_POPULATION: [("A", 1960), ("C", None, 1), ("D", -5, 1)],
    }
    with warehouse.draft() as release:
        for table, rows in rows_by_table.items():
            release.replace(table, create_df(spark, table.rejects.ddl, rows))
    with pytest.raises(CheckFailedError) as exc_info:
        load.audit_core(release)
    assert collect_sorted_rows(exc_info.value.violations) == [
        ("core.dim_country", "E", "repeated"),
        ("core.fact_coffee", "B", "repeated"),
        ("core.fact_coffee", None, "null_key"),
        ("core.fact_population", "C", "null_key"),
        ("core.fact_population", "D", "year_range"),
    ]


def test_audit_of_valid_tables_shuffles_few_rows_per_country(
    spark, warehouse, monkeypatch
):
    countries_df = spark.range(0, 100, 1, 2).selectExpr(
        "string(id) AS iso3", "'Alba' AS country_name", "string(NULL) AS reason"
    )
    country_years_df = countries_df.selectExpr(
        "*", "explode(sequence(1960, 2025)) AS year"
    )
    with warehouse.draft() as release:
        release.replace(model.DIM_COUNTRY, countries_df)
        release.replace(
            model.FACT_COFFEE, country_years_df.withColumnRenamed("year", "market_year")
        )
        release.replace(model.FACT_POPULATION, country_years_df)
    shuffle_row_counts = []

    def track_shuffle_rows(action):
        def wrapper(*args):
            shuffle_row_counts.append(count_shuffle_rows(args[-1]))
            return action(*args)

        return wrapper

    monkeypatch.setattr(load, "materialize", track_shuffle_rows(materialize))
    monkeypatch.setattr(
        load.constraints, "enforce", track_shuffle_rows(load.constraints.enforce)
    )
    load.audit_core(release)
    assert 0 < sum(shuffle_row_counts) < 20 * 100


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark, *[lambda: get_first_input_file(materialize(spark.range(3)))] * 2
        )
        assert all(file.exists() for file in scoped_files)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        urlparse(checkpoint_dir).path
    )
    assert not any(file.exists() for file in scoped_files)
