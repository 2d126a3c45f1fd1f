"""Backfill a streaming job from an archive, using the same code path as live data.

The archive is written as files under ``backfill/`` in the warehouse, which are moved from
``waiting`` to ``landing`` in rounds. An interrupted backfill resumes when it is rerun.
"""

import math
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from marketpanel.operators.reshape import conform_columns
from marketpanel.runtime.files import Folder
from marketpanel.runtime.threads import run_concurrently
from marketpanel.sources import csv_files, exports
from marketpanel.sources.warehouse import Warehouse
from marketpanel.streaming.landing import stage_observations
from marketpanel.streaming.revisions import FEED, read_feed
from marketpanel.streaming.sink import StreamJob

REPLAY_ROUNDS = 3


def replay_revisions(
    revisions_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    warehouse: Warehouse,
    num_rounds: int = REPLAY_ROUNDS,
) -> None:
    """Replay archived revisions in arrival order, in ``num_rounds`` rounds of similar size."""
    archive_df = conform_columns(revisions_df, FEED.columns)

    def write_files(output_dir: str) -> None:
        arrivals_df = archive_df.selectExpr(
            "*", "double(timestamp(received_at)) AS arrival"
        )
        cutoffs = arrivals_df.approxQuantile(
            "arrival", [i / num_rounds for i in range(1, num_rounds)], 0.01
        )
        round_expr = " + ".join(
            ["0", *(f"int(arrival > {cutoff!r}D)" for cutoff in cutoffs)]
        )
        pending_df = arrivals_df.selectExpr(
            *FEED.columns, f"lpad({round_expr}, 9, '0') AS wave"
        )
        pending_df.write.partitionBy("wave").parquet(output_dir)

    def build_job(landing_dir: str) -> StreamJob:
        return job_factory(read_feed(warehouse.spark, landing_dir))

    _backfill(archive_df, write_files, build_job, warehouse, num_rounds)


def replay_observation_files(
    lines_df: DataFrame,
    warehouse: Warehouse,
    num_rounds: int = REPLAY_ROUNDS,
    lines_per_piece: int = csv_files.LINES_PER_CHUNK,
) -> None:
    """Restore the archived observation files as CSV and stage them, oldest snapshot date first."""
    archive_df = lines_df.filter(f"source = '{exports.OBSERVATIONS.source}'")
    write_files = partial(
        csv_files.restore_files, archive_df, lines_per_piece=lines_per_piece
    )
    build_job = partial(stage_observations, warehouse.spark, files_per_batch=None)
    _backfill(archive_df, write_files, build_job, warehouse, num_rounds)


def _backfill(
    archive_df: DataFrame,
    write_files: Callable[[str], None],
    build_job: Callable[[str], StreamJob],
    warehouse: Warehouse,
    num_rounds: int,
) -> None:
    """Move archive files to the landing folder in rounds, running the job to completion each time."""
    warehouse.root.make("backfill/idle")
    job_name = build_job(warehouse.root.path("backfill/idle")).name
    folder = Folder(warehouse.spark, warehouse.root.path(f"backfill/{job_name}"))

    def compute_fingerprint() -> str:
        return str(tuple(archive_df.selectExpr("count(*)", "sum(hash(*))").first()))

    if folder.glob("waiting"):
        if folder.read_text("waiting/fingerprint") != compute_fingerprint():
            raise ValueError(
                f"{job_name} was backfilled from another archive in {warehouse.root.uri}"
            )
    elif job_name in warehouse.current().notes:
        raise ValueError(
            f"{job_name} already follows another folder in {warehouse.root.uri}"
        )
    else:
        temp_dir = f"draft-{uuid.uuid4().hex}"
        fingerprint, _ = run_concurrently(
            warehouse.spark,
            compute_fingerprint,
            lambda: write_files(folder.path(temp_dir)),
        )
        folder.write_text(f"{temp_dir}/fingerprint", fingerprint)
        folder.rename(temp_dir, "waiting")

    folder.make("landing")
    job = build_job(folder.path("landing"))
    pending_dirs = folder.glob("waiting/*=*")
    dirs_per_round = max(1, math.ceil(len(pending_dirs) / num_rounds))
    for start in range(0, max(1, len(pending_dirs)), dirs_per_round):
        for partition_dir in pending_dirs[start : start + dirs_per_round]:
            folder.rename(partition_dir, partition_dir.replace("waiting", "landing", 1))
        job.start(warehouse).awaitTermination()
