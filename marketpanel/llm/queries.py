"""Jobs that run the text operators on a data directory, each called as ``job(spark, data_dir)``.

The jobs read the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables. Tokenizer files
are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import (
    exact_dedup,
    html_text,
    licenses,
    near_dedup,
    neighbours,
    packing,
    sentence_pieces,
    substring_dedup,
    toxicity,
)
from marketpanel.sources.tables import read_as_stored

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# Hold out a third of the labels from training so they can be used to measure accuracy.
HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder with {filename}"
        )
    return os.path.join(directory, filename)


def train_toxicity_on_split(
    docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out split."""
    labels_df = read_as_stored(docs_df.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs_df, labels_df.filter(f"NOT ({HELD_OUT})"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    docs_df = read_as_stored(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(BYTE_PAIR_TOKENIZER, tokenizer_dir)
    return packing.pack_by_retrieval(docs_df, tokenizer_path, END_ID).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label (score >= 0.7)."""
    docs_df = read_as_stored(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs_df, train_toxicity_on_split(docs_df, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output hash."""
    docs_df = read_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes_expr = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.length)"
    )
    return substring_dedup.remove_repeats(docs_df).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return licenses.scan_licenses(read_as_stored(spark, data_dir, "documents"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs_df = read_as_stored(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = sentence_pieces.encode_pieces(docs_df, model_path, verify=True)
    return encoded_df.selectExpr("doc_id", "size(ids) AS n_pieces", "ids", "round_trip")


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of each vector whose id is divisible by 20."""
    vectors_df = read_as_stored(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    return neighbours.search_index(neighbours.build_index(vectors_df), queries_df, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts_df = html_text.extract_main_text(read_as_stored(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return exact_dedup.exact_duplicates(read_as_stored(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return near_dedup.near_duplicates(read_as_stored(spark, data_dir, "documents"))
