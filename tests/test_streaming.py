"""Streaming tests covering out-of-order rows, duplicates and failure recovery."""

import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketpanel import model
from marketpanel.plans import load
from marketpanel.queries import catalog, streams
from marketpanel.queries.dataset import Dataset
from marketpanel.runtime.threads import run_concurrently
from marketpanel.sources import tables
from marketpanel.streaming import landing, revisions
from marketpanel.streaming.sink import StreamJob
from tests.support import (
    create_arrow_table,
    assert_matches_specification,
    assert_rows,
    collect_sorted_rows,
    settings,
)


class FailAfterPublish(StreamJob):
    """Fails after publishing a batch but before the checkpoint commit, forcing a replay."""

    def publish(self, warehouse, batch_df, batch_id):
        super().publish(warehouse, batch_df, batch_id)
        raise RuntimeError("stopped on purpose")


def stops_before_publishing(job: StreamJob) -> StreamJob:
    def apply_then_fail(release, batch_df):
        job.apply(release, batch_df)
        raise RuntimeError("stopped on purpose")

    return replace(job, apply=apply_then_fail)


def run_until_it_stops(job: StreamJob, warehouse) -> None:
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.start(warehouse).awaitTermination()


def test_feed_jobs_share_a_warehouse_and_recover_from_failures(
    spark, odd_dir, warehouse, tmp_path
):
    sources = Dataset(spark, str(odd_dir)).sources
    load.rebuild(warehouse, sources)
    archive = pq.read_table(odd_dir / f"{tables.REVISIONS}.parquet")
    shuffled = archive.take(random.Random(1).sample(range(len(archive)), len(archive)))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    feed = revisions.read_feed(spark, str(landing_dir))
    jobs = [
        revisions.latest_values(feed),
        revisions.release_activity(feed),
        revisions.revision_jumps(feed),
        revisions.name_gate(feed, sources.register, sources.rules),
        revisions.global_trend(feed, sources.register, sources.rules),
    ]

    def run_jobs_until_failure(inject_failure) -> None:
        run_concurrently(
            spark,
            *(
                partial(run_until_it_stops, inject_failure(job), warehouse)
                for job in jobs
            ),
        )

    pq.write_table(shuffled[:250], landing_dir / "1.parquet")
    run_jobs_until_failure(lambda job: FailAfterPublish(**vars(job)))
    pq.write_table(shuffled[250:], landing_dir / "2.parquet")
    run_jobs_until_failure(stops_before_publishing)
    for query in [job.start(warehouse) for job in jobs]:
        query.awaitTermination()

    snapshot = warehouse.current()
    results = {
        "stream_latest_values": snapshot.read(revisions.CURRENT_VALUES),
        "stream_release_activity": revisions.build_activity_report(snapshot),
        "stream_revision_jumps": snapshot.read(revisions.OPEN_FLAGS),
        "stream_name_gate": revisions.build_resolution_report(snapshot),
        "stream_global_trend": snapshot.read(model.GLOBAL_TREND),
    }
    for name, result in results.items():
        assert_matches_specification(result, odd_dir, name)


def test_backfills_resume_after_interruption(
    spark, odd_dir, empty_dir, warehouse, monkeypatch
):
    original_start = StreamJob.start
    backfills = catalog.discover_jobs(streams)

    def start_once(job, target):
        if job.name in target.current().notes:
            raise InterruptedError("stopped on purpose")
        return original_start(job, target)

    def assert_interrupted(name: str) -> None:
        with pytest.raises(InterruptedError):
            backfills[name](spark, str(odd_dir), warehouse.root.uri)

    def assert_completes(name: str) -> None:
        assert_matches_specification(
            backfills[name](spark, str(odd_dir), warehouse.root.uri), odd_dir, name
        )

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "start", start_once)
        run_concurrently(
            spark, *(partial(assert_interrupted, name) for name in backfills)
        )
    run_concurrently(spark, *(partial(assert_completes, name) for name in backfills))
    assert_completes("stream_release_activity")
    with pytest.raises(ValueError, match="another archive"):
        streams.stream_latest_values(spark, str(empty_dir), warehouse.root.uri)


def test_single_row_batch_rewrites_one_file_in_decade_partition(
    spark, odd_dir, warehouse, tmp_path
):
    sources = Dataset(spark, str(odd_dir)).coffee_sources
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    feed = revisions.read_feed(spark, str(landing_dir))
    trend_job = revisions.global_trend(feed, sources.register, sources.rules)
    target_tables = (
        model.FACT_COFFEE,
        model.APPLIED_REVISIONS,
        revisions.CURRENT_VALUES,
    )

    def ingest_and_list_files(day: int, keys: list) -> list[set[str]]:
        timestamp = datetime(2025, 1, day)
        rows = [
            (1000 * day + n, timestamp, timestamp, name, year, "Imports", Decimal(day))
            for n, (name, year) in enumerate(keys)
        ]
        pq.write_table(
            create_arrow_table(revisions.FEED.ddl, rows), landing_dir / f"{day}.parquet"
        )
        for query in [
            job.start(warehouse) for job in (trend_job, revisions.latest_values(feed))
        ]:
            query.awaitTermination()
        return [
            set(warehouse.current().read(table, [1990]).inputFiles())
            for table in target_tables
        ]

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        with warehouse.release() as release:
            load.load_core(release, sources, facts=[model.FACT_COFFEE])
        facts_with_names = release.read(model.FACT_COFFEE, [1990]).join(
            release.read(model.NAMES), "iso3"
        )
        keys = collect_sorted_rows(
            facts_with_names.select("source_name", "market_year")
        )
        for before, after in zip(
            ingest_and_list_files(1, keys), ingest_and_list_files(2, keys[:1])
        ):
            assert len(before) > 5 and len(before - after) == 1

    state = spark.read.format("statestore").load(
        warehouse.root.path("checkpoints/latest_values")
    )
    assert state.select("key.*").columns == ["revision_id"]


def test_late_revision_retracts_jump_flag(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = revisions.revision_jumps(revisions.read_feed(spark, str(landing_dir)))

    def ingest_and_get_flags(values_by_day: dict[int, int]) -> list[tuple]:
        rows = [
            (
                day,
                datetime(2025, 1, day),
                datetime(2025, 2, 1),
                "Alba",
                2024,
                "Imports",
                Decimal(value),
            )
            for day, value in values_by_day.items()
        ]
        pq.write_table(
            create_arrow_table(revisions.FEED.ddl, rows),
            landing_dir / f"{rows[0][0]}.parquet",
        )
        job.start(warehouse).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(revisions.OPEN_FLAGS).select("revision_id", "previous_id")
        )

    assert ingest_and_get_flags({1: 1, 3: 60}) == [(3, 1)]
    assert ingest_and_get_flags({2: 8}) == []


def test_deduplicates_within_and_across_batches_of_one_run(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    timestamp = datetime(2025, 1, 1)
    for file_no in range(1, 4):
        rows = [
            (n, timestamp, timestamp, "Alba", 2024, "Imports", Decimal(n))
            for n in [0] * 500 + [file_no]
        ]
        pq.write_table(
            create_arrow_table(revisions.FEED.ddl, rows),
            landing_dir / f"{file_no}.parquet",
        )
    feed = revisions.read_feed(spark, str(landing_dir), files_per_batch=1)
    for job in (revisions.latest_values(feed), revisions.release_activity(feed)):
        job.start(warehouse).awaitTermination()

    snapshot = warehouse.current()
    assert snapshot.notes == {"latest_values": 2, "release_activity": 2}
    assert_rows(
        snapshot.read(revisions.CURRENT_VALUES),
        [("Alba", 2024, "Imports", 3, timestamp, 3, 4)],
    )
    assert_rows(
        revisions.build_activity_report(snapshot),
        [(timestamp.date(), 4, 1499, 0, 1, timestamp)],
    )


def test_each_landed_file_is_staged_exactly_once(spark, warehouse, tmp_path):
    date_dir = tmp_path / "landing" / "2025-07-01"
    date_dir.mkdir(parents=True)
    job = landing.stage_observations(spark, str(date_dir.parent))
    # The last line is intentionally malformed.
    csv_text = "Country_Name,Market_Year,Attribute_Description,Value\nA,2020,Imports,1.5\nA,20x0\n"

    (date_dir / "part-1.csv").write_text(csv_text)
    run_until_it_stops(FailAfterPublish(**vars(job)), warehouse)
    (date_dir / "part-2.csv").write_text(csv_text)
    (date_dir / "part-3.csv").write_text(csv_text.replace("Value", "Amount"))
    (date_dir.parent / "undated.csv").write_text(csv_text)
    job.start(warehouse).awaitTermination()

    landing_date = date(2025, 7, 1)
    snapshot = warehouse.current()
    assert_rows(
        landing.build_landing_report(snapshot),
        [
            (landing_date, 1, True, 1, 1, Decimal("1.5")),
            (landing_date, 2, True, 1, 1, Decimal("1.5")),
            (landing_date, 3, False, 0, 0, None),
            (None, 0, True, 1, 1, Decimal("1.5")),
        ],
    )
    quarantined = snapshot.read(landing.STAGED_OBSERVATIONS.rejects)
    assert_rows(
        quarantined.select("line_no", "line_text", "reason"),
        [(3, "A,20x0", "bad_number")] * 3,
    )
    assert snapshot.read(landing.REJECTED_LINES).count() == 3
