"""Streaming jobs over the revision feed, which has late, out-of-order and duplicate records.

Each job's output depends only on the revisions seen so far, not on their order or batching.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.measures import is_slip
from marketpanel.functions.sql import exprs
from marketpanel.operators.joins import lookup_join, union_all
from marketpanel.operators.ordering import rank_rows
from marketpanel.operators.resolution import resolve_entities
from marketpanel.plans import load
from marketpanel.plans.revisions import (
    HAS_CELL_KEY,
    REVISION_ORDER,
    merge_revisions,
    refresh_global_trend,
)
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import WarehouseSnapshot, Release, collect_partitions
from marketpanel.streaming.sink import StreamJob

LATE_AFTER_HOURS = 24
GLOBAL_TREND_JOB = "global_trend"

FEED = Table(
    "feed.revisions",
    {
        "revision_id": "bigint",
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **model.CELL_COLUMNS,
        "value": model.VALUE_TYPE,
    },
)

CURRENT_VALUES = Table(
    "feed.current_values",
    {**model.APPLIED_REVISIONS.columns, "revision_count": "bigint"},
    key=model.CELL_KEY,
    partition=model.decade_of("market_year"),
)

RESOLVED_REVISIONS = Table(
    "feed.resolved_revisions",
    {**FEED.columns, "status": "string", "iso3": "string"},
    reject_columns=model.REASON_COLUMN,
)
EXCLUDED_REVISIONS = Table("feed.excluded_revisions", RESOLVED_REVISIONS.columns)

ARRIVALS = Table(
    "feed.arrivals",
    {
        "revision_id": "bigint",
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "country_name": "string",
        "copies": "bigint",
    },
    key=("revision_id", "published_at"),
    partition="year(published_at) * 10 + quarter(published_at)",
)

VALUE_HISTORY = Table(
    "feed.value_history",
    model.APPLIED_REVISIONS.columns,
    partition=model.decade_of("market_year"),
)
OPEN_FLAGS = Table(
    "feed.open_flags",
    {
        "revision_id": "bigint",
        **model.CELL_COLUMNS,
        "value": model.VALUE_TYPE,
        "previous_id": "bigint",
        "previous_value": model.VALUE_TYPE,
    },
    key=("revision_id",),
    partition=VALUE_HISTORY.partition,
)


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read revisions as a stream from the Parquet files under ``feed_dir``."""
    reader = spark.readStream.schema(FEED.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(feed_dir, recursiveFileLookup=True)


def _build_deduplicated_job(
    name: str,
    feed: DataFrame,
    tables: Sequence[Table],
    process_batch: Callable[[Release, DataFrame], None],
) -> StreamJob:
    """Build a job that deduplicates by ``revision_id``, processing each revision exactly once.

    The streaming state holds only the IDs seen so far.
    """
    return StreamJob(name, feed.dropDuplicates(["revision_id"]), tables, process_batch)


def latest_values(feed: DataFrame) -> StreamJob:
    """Maintain ``CURRENT_VALUES`` with each revised cell's latest revision and revision count."""

    def upsert_latest_values(release: Release, batch_df: DataFrame) -> None:
        keys_df = batch_df.select(*model.CELL_KEY).distinct()
        partitions = collect_partitions(CURRENT_VALUES, batch_df)
        existing_df = release.read(CURRENT_VALUES, partitions).join(
            keys_df, list(model.CELL_KEY), "left_semi"
        )
        candidates_df = existing_df.unionByName(
            batch_df.selectExpr("*", "1L AS revision_count")
        )
        latest_df = candidates_df.groupBy(*model.CELL_KEY).agg(
            *exprs(
                f"max_by(revision_id, {REVISION_ORDER}) AS revision_id",
                "max(published_at) AS published_at",
                f"max_by(value, {REVISION_ORDER}) AS value",
                "sum(revision_count) AS revision_count",
            )
        )
        release.upsert(CURRENT_VALUES, latest_df, keys_df, partitions)

    valid_df = feed.filter(HAS_CELL_KEY).select(*model.APPLIED_REVISIONS.columns)
    return _build_deduplicated_job(
        "latest_values", valid_df, [CURRENT_VALUES], upsert_latest_values
    )


def name_gate(feed: DataFrame, register: DataFrame, rules: DataFrame) -> StreamJob:
    """Store each revision once: resolved to an ``iso3``, excluded, or rejected with a reason."""

    def resolve_and_route(release: Release, batch_df: DataFrame) -> None:
        names_df = batch_df.selectExpr("country_name AS source_name").distinct()
        resolution_df = materialize(resolve_entities(names_df, register, rules))
        classified_df = batch_df.join(
            resolution_df.withColumnRenamed("source_name", "country_name"),
            "country_name",
            "left",
        ).fillna({"status": "unresolved"})
        included_df = load.with_resolution_reject_reason(
            classified_df.filter("status <> 'excluded'")
        )
        run_concurrently(
            release.spark,
            lambda: release.append(RESOLVED_REVISIONS, included_df),
            lambda: release.append(
                EXCLUDED_REVISIONS, classified_df.filter("status = 'excluded'")
            ),
        )

    return _build_deduplicated_job(
        "name_gate", feed, [RESOLVED_REVISIONS, EXCLUDED_REVISIONS], resolve_and_route
    )


def build_resolution_report(snapshot: WarehouseSnapshot) -> DataFrame:
    """Report the resolution status, revision count and first arrival time of each source name."""
    revisions_df = union_all(
        map(snapshot.read_with_rejects, (RESOLVED_REVISIONS, EXCLUDED_REVISIONS))
    )
    return revisions_df.groupBy(
        F.expr("country_name AS source_name"), "status", "iso3"
    ).agg(*exprs("count(*) AS revision_count", "min(received_at) AS first_received"))


def global_trend(feed: DataFrame, register: DataFrame, rules: DataFrame) -> StreamJob:
    """Merge each batch into a loaded warehouse's fact table and refresh the global totals.

    The merge is idempotent, so this job needs no deduplication state.
    """

    def merge_batch(release: Release, batch_df: DataFrame) -> None:
        merge_revisions(release, batch_df, register, rules)
        refresh_global_trend(release)

    return StreamJob(GLOBAL_TREND_JOB, feed, [], merge_batch)


def release_activity(feed: DataFrame) -> StreamJob:
    """Maintain ``ARRIVALS`` with each revision's publish time, arrival time and delivery count."""

    def upsert_arrivals(release: Release, batch_df: DataFrame) -> None:
        release.upsert(ARRIVALS, batch_df)

    min_exprs = (
        f"min({name}) AS {name}"
        for name in ("published_at", "received_at", "country_name")
    )
    arrivals_df = feed.groupBy("revision_id").agg(
        *exprs(*min_exprs, "count(*) AS copies")
    )
    return StreamJob(
        "release_activity",
        arrivals_df,
        [ARRIVALS],
        upsert_arrivals,
        output_mode="update",
    )


def build_activity_report(snapshot: WarehouseSnapshot) -> DataFrame:
    """Report the number of revisions, duplicates and late arrivals per publication date."""
    is_late = f"received_at > published_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    return (
        snapshot.read(ARRIVALS)
        .groupBy(F.expr("date(published_at) AS published_on"))
        .agg(
            *exprs(
                "count(*) AS revision_count",
                "sum(copies - 1) AS repeat_count",
                f"count_if({is_late}) AS late_count",
                "count(DISTINCT country_name) AS name_count",
                "max(received_at) AS last_received",
            )
        )
    )


def find_magnitude_jumps(history_df: DataFrame) -> DataFrame:
    """Find revisions that differ from their cell's previous value by about the scale error factor.

    Revisions may be heavily skewed toward one cell, which a window would sort in a single task.
    Instead, they are ranked with a distributed sort and self-joined to their predecessors.
    """
    ranked_df = rank_rows(
        history_df, ["published_at", "revision_id"], by=model.CELL_KEY
    )
    previous_df = ranked_df.selectExpr(
        *model.CELL_KEY,
        "rank + 1 AS rank",
        "revision_id AS previous_id",
        "value AS previous_value",
    )
    return (
        ranked_df.join(previous_df, [*model.CELL_KEY, "rank"])
        .filter(is_slip("value", "previous_value", model.SCALE_ERROR_FACTOR))
        .select(*OPEN_FLAGS.columns)
    )


def revision_jumps(feed: DataFrame) -> StreamJob:
    """Maintain ``OPEN_FLAGS``. Late revisions are ordered by publish time and may clear a flag."""

    def recompute_flags(release: Release, batch_df: DataFrame) -> None:
        keys_df = batch_df.select(*model.CELL_KEY).distinct()
        partitions = collect_partitions(VALUE_HISTORY, batch_df)
        existing_df = lookup_join(
            release.read(VALUE_HISTORY, partitions),
            keys_df,
            model.CELL_KEY,
            "left_semi",
        )
        history_df = existing_df.unionByName(batch_df)
        run_concurrently(
            release.spark,
            lambda: release.append(VALUE_HISTORY, batch_df),
            lambda: release.upsert(
                OPEN_FLAGS, find_magnitude_jumps(history_df), keys_df, partitions
            ),
        )

    positive_df = feed.filter(f"value > 0 AND {HAS_CELL_KEY}").select(
        *VALUE_HISTORY.columns
    )
    return _build_deduplicated_job(
        "revision_jumps", positive_df, [VALUE_HISTORY, OPEN_FLAGS], recompute_flags
    )
