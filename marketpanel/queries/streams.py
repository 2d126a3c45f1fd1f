"""Streaming jobs, backfilled from the archived feed in several batches with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.plans import load, marts
from marketpanel.queries.dataset import Dataset, open_warehouse
from marketpanel.sources.tables import EXPORT_LINES, REGISTER, REVISIONS, RULES
from marketpanel.streaming import landing, revisions
from marketpanel.streaming.replay import replay_observation_files, replay_revisions


def stream_latest_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the revision feed and return the latest value of each revised observation."""
    warehouse = open_warehouse(spark, warehouse_dir)
    replay_revisions(
        Dataset(spark, data_dir).table(REVISIONS), revisions.latest_values, warehouse
    )
    return warehouse.read(revisions.CURRENT_VALUES)


def stream_name_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Accept known countries, quarantine unknown names, and report on each name in the feed."""
    archive_df, register_df, rules_df = Dataset(spark, data_dir).open(
        REVISIONS, REGISTER, RULES
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    replay_revisions(
        archive_df,
        partial(revisions.name_gate, register=register_df, rules=rules_df),
        warehouse,
    )
    return revisions.build_resolution_report(warehouse.current())


def stream_global_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return annual global totals, updated as revisions supersede earlier values."""
    dataset = Dataset(spark, data_dir)
    sources = dataset.coffee_sources
    warehouse = open_warehouse(spark, warehouse_dir)
    if revisions.GLOBAL_TREND_JOB not in warehouse.current().notes:
        with warehouse.release() as release:
            load.load_core(release, sources, facts=[model.FACT_COFFEE])
            release.replace(
                model.GLOBAL_TREND, marts.global_trend(release.read(model.FACT_COFFEE))
            )
    job = partial(
        revisions.global_trend, register=sources.register, rules=sources.rules
    )
    replay_revisions(dataset.table(REVISIONS), job, warehouse)
    return warehouse.read(model.GLOBAL_TREND)


def stream_release_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count issued, late and duplicate revisions per publication day."""
    warehouse = open_warehouse(spark, warehouse_dir)
    replay_revisions(
        Dataset(spark, data_dir).table(REVISIONS), revisions.release_activity, warehouse
    )
    return revisions.build_activity_report(warehouse.current())


def stream_revision_jumps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revisions that change a value by roughly the bag-to-kg factor of 60."""
    warehouse = open_warehouse(spark, warehouse_dir)
    replay_revisions(
        Dataset(spark, data_dir).table(REVISIONS), revisions.revision_jumps, warehouse
    )
    return warehouse.read(revisions.OPEN_FLAGS)


def stream_export_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the observation files and report what was staged from each."""
    warehouse = open_warehouse(spark, warehouse_dir)
    replay_observation_files(Dataset(spark, data_dir).table(EXPORT_LINES), warehouse)
    return landing.build_landing_report(warehouse.current())
