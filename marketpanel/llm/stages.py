"""Run checkpointed pipeline stages, resuming an interrupted run after its last completed stage.

Each stage attempt writes to a new ``<stage>/<attempt>`` directory and commits by writing a lineage
marker that records its input. Nothing is overwritten or renamed, so this works on object stores as
well as HDFS. A result is reused only if its recorded input matches, so rerunning a stage also
reruns all downstream stages.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketpanel.llm.tasks import materialize
from marketpanel.operators.joins import union_with_label
from marketpanel.runtime.files import Folder
from marketpanel.runtime.scratch import new_scratch_path, scratch_scope
from marketpanel.sources.tables import get_table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_MARKER = "_made_from"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Run the stages and return ``documents`` and each materialized result, by name and in order.

    Results are written to ``output_dir`` if given; otherwise they are kept in the checkpoint
    directory until the application ends. Inputs are identified by path, so use a new
    ``output_dir`` after modifying a table in place.
    """
    output = Folder(spark, output_dir or new_scratch_path(spark, "stages"))
    input_path = get_table_path(data_dir, "documents")
    docs_df = spark.read.parquet(input_path)
    results = {"documents": docs_df}
    for name, stage in stages:
        if attempt_dir := _find_completed_attempt(output, name, input_path):
            docs_df = spark.read.parquet(output.path(attempt_dir))
        else:
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            with scratch_scope(spark):
                docs_df = materialize(
                    stage(spark, docs_df, data_dir), output.path(attempt_dir)
                )
            output.write_text(f"{attempt_dir}/{_LINEAGE_MARKER}", input_path)
        results[name], input_path = docs_df, attempt_dir
    return results


def summarise_stages(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stage``, ``step``, ``row_count`` and ``text_bytes`` for each result.

    ``text_bytes`` is null for results without a ``text`` column.
    """

    def compute_stats(step: int, df: DataFrame) -> DataFrame:
        size = (
            "coalesce(sum(octet_length(text)), 0)"
            if "text" in df.columns
            else "bigint(NULL)"
        )
        return df.selectExpr(
            f"{step} AS step", "count(*) AS row_count", f"{size} AS text_bytes"
        )

    stats = {
        name: compute_stats(step, df) for step, (name, df) in enumerate(results.items())
    }
    return union_with_label(stats, "stage").orderBy("step")


def _find_completed_attempt(
    output: Folder, stage_name: str, input_path: str
) -> str | None:
    markers = output.glob(f"{stage_name}/*/{_LINEAGE_MARKER}")
    return next(
        (m.rpartition("/")[0] for m in markers if output.read_text(m) == input_path),
        None,
    )
