"""Process raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output documents, and the source table
directory. Its result is written as Parquet to the shared checkpoint directory and read back, so
losing an executor recomputes at most part of one stage. If a dedicated output directory is given,
an interrupted run resumes after its last completed stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
)
from marketpanel.llm.stages import summarise_stages, run_stages
from marketpanel.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the ``labels`` table."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_on_split(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of 100 bytes or more, and recompute ``n_chars``."""
    deduplicated = substring_dedup.drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack related documents into 2048-token sequences, one row per piece."""
    tokenizer = queries.tokenizer_file(queries.BYTE_PAIR_TOKENIZER)
    pieces = packing.pack_by_retrieval(docs, tokenizer, queries.END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Stages already checkpointed in ``output_dir`` are skipped.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)["packing"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print a summary of each stage's output."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    summarise_stages(
        run_stages(build_session(), STAGES, args.tables, args.output)
    ).show(truncate=False)


if __name__ == "__main__":
    main()
