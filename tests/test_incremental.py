"""Tests for merges and incremental loads: rebuild parity, idempotency and partition reuse."""

from datetime import date
from decimal import Decimal

import pytest

from marketpanel import model
from marketpanel.plans import load, revisions, snapshots
from marketpanel.queries.dataset import Dataset
from marketpanel.sources import tables
from marketpanel.sources.exports import Exports
from marketpanel.streaming.revisions import global_trend
from tests.support import SPECIFICATIONS, assert_equals_sql, assert_rows, create_df


def build_revised_observations_sql(query_name: str) -> str:
    return f"""
        WITH revised AS ({SPECIFICATIONS["revised_observations"]})
        FROM (WITH coffee_observations AS (FROM revised) FROM ({SPECIFICATIONS[query_name]}))"""


def assert_matches_full_rebuild(version, data_dir) -> None:
    for table in (*model.CORE, *model.MARTS):
        query_name = (
            table.short_name if table in model.MARTS else f"load_{table.short_name}"
        )
        assert_equals_sql(
            version.read(table), data_dir, build_revised_observations_sql(query_name)
        )


def test_out_of_order_and_duplicate_merges_match_full_rebuild(
    spark, odd_dir, warehouse
):
    dataset = Dataset(spark, str(odd_dir))
    sources = dataset.sources
    revisions_df = dataset.table(tables.REVISIONS)
    load.rebuild(warehouse, sources)
    initial_version = warehouse.current()

    def merge_revisions(condition: str) -> None:
        revisions.publish_revisions(
            warehouse,
            revisions_df.filter(condition),
            sources.register,
            sources.rules,
            sources.population,
        )

    merge_revisions("market_year >= 1990 AND published_at >= '2025-04-01'")
    for table in (model.FACT_COFFEE, model.MARKET_GROWTH):
        assert (
            warehouse.current().folders(table, [1980])
            == initial_version.folders(table, [1980])
            != []
        )
    merge_revisions("market_year < 1990 OR published_at < '2025-04-01'")
    merge_revisions("revision_id % 2 = 0")

    merged_version = warehouse.current()
    assert (
        merged_version.read(model.DIM_COUNTRY).count()
        > initial_version.read(model.DIM_COUNTRY).count()
    )
    assert_matches_full_rebuild(merged_version, odd_dir)
    assert_equals_sql(
        merged_version.read(model.UNRESOLVED_REVISIONS).select("revision_id", "reason"),
        odd_dir,
        f"""SELECT revision_id, status AS reason FROM ({SPECIFICATIONS["cell_revisions"]})
            JOIN ({build_revised_observations_sql("unresolved_names_gate")})
            ON source_name = country_name""",
    )


def test_incremental_load_persists_watermark_and_skips_closed_years(spark, warehouse):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    rows = [
        (july, "A", 2022, 1),
        (july, "A", 2023, 2),
        (july, "B", 2023, 3),
        (july, "A", 2205, 9),
    ]
    rows += [
        (august, "A", 2022, 5),
        (august, "C", 2022, 6),
        (august, "A", 2023, 7),
        (august, "A", 2024, 8),
    ]
    observations_df = create_df(
        spark,
        f"snapshot_date date, {snapshots.LOADED_CELLS.ddl}",
        [
            (snapshot_date, name, year, "Imports", Decimal(value))
            for snapshot_date, name, year, value in rows
        ],
    ).drop("loaded_from")

    snapshots.load_snapshot(warehouse, observations_df, july)
    closed_year_dirs = warehouse.current().folders(snapshots.LOADED_CELLS, [2022])
    for snapshot_date in (august, august, july):
        snapshots.load_snapshot(warehouse, observations_df, snapshot_date)
        current_version = warehouse.current()
        assert current_version.notes["watermark"] == 2024
        assert (
            current_version.folders(snapshots.LOADED_CELLS, [2022]) == closed_year_dirs
        )
        assert_rows(
            current_version.read(snapshots.LOADED_CELLS).drop("attribute_description"),
            [
                ("A", 2022, 1, july),
                ("B", 2023, 3, july),
                ("A", 2023, 7, august),
                ("A", 2024, 8, august),
            ],
        )


def test_older_snapshot_does_not_overwrite_open_year(spark, warehouse):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    rows = [
        (snapshot_date, "A", 2024, "Imports", Decimal(snapshot_date.month))
        for snapshot_date in (july, august)
    ]
    observations_df = create_df(
        spark, f"snapshot_date date, {snapshots.LOADED_CELLS.ddl}", rows
    )
    for snapshot_date in (july, august, july):
        snapshots.load_snapshot(
            warehouse, observations_df.drop("loaded_from"), snapshot_date
        )
    assert_rows(
        warehouse.read(snapshots.LOADED_CELLS), [("A", 2024, "Imports", 8, august)]
    )
