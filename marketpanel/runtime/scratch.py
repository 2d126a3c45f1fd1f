"""Intermediate tables in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached. This survives executor loss,
truncates the lineage and provides accurate size statistics, so Spark only broadcasts results
that are actually below the broadcast threshold.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketpanel.runtime.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketpanel-"))
    return spark.sparkContext.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> OwnedFolder:
    return _scope.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    with _lock:
        root = _get_shared_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = OwnedFolder(spark, root, "marketpanel-")
            _application_folders[key].remove_at_exit()
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path on shared storage that is deleted when the enclosing scope exits.

    With ``lasting``, or outside any scope, the path is kept until the application exits.
    """
    folder = _get_application_folder(spark) if lasting else _get_current_folder(spark)
    return folder.path(f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Use for jobs that store their results elsewhere, and for each batch of a long-running stream.
    """
    folder = OwnedFolder(spark, _get_current_folder(spark).uri, "scope-")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)
