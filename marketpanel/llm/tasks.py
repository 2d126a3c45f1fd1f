"""Helpers for running vectorized code in Spark tasks and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.runtime.files import Folder
from marketpanel.runtime.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Vectorized code is fastest when a text slice's working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those added later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_applications or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code", lasting=True))
    folder.write_bytes(f"{package_dir.name}.zip", zip_buffer.getvalue())
    sc.addPyFile(folder.path(f"{package_dir.name}.zip"))
    _shipped_applications.add(sc.applicationId)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new ``path``, by default in the shared checkpoint folder, and read it back.

    The output survives executor loss, so its shuffle files are cleaned up immediately. A job then
    needs disk space for its largest step rather than for the sum of its steps.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Convert a corpus to the operators' standard schema, avoiding column name collisions.

    ``doc_id`` is a long, ``text`` is UTF-8 bytes (empty for null) and ``original`` is the whole
    input row. ``row_hash`` deterministically distinguishes rows with null or duplicate ids.
    """
    ship_package(docs.sparkSession)
    doc_id = F.col(id_col).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.xxhash64(doc_id, text).alias("row_hash"),
        F.struct("*").alias("original"),
    )


def arrow_udf_column(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. All other columns stay in the JVM."""
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list]]:
    """Yield ``(row slice, values)`` chunks of about ``target_bytes``, without splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Batches:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows, without splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.argmax(keys == keys[-1]))
            if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
                yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
                buffer = []
            buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
