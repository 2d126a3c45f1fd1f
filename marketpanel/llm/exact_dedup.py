"""Two-pass exact deduplication, using a Bloom filter to find duplicate candidates.

In the first pass, each task records which bits its texts set and which are set more than once. The
partial filters are merged block by block: a bit is *repeated* if one task set it twice or two tasks
set it. Identical texts set the same bits, so in the second pass a row with any non-repeated bit is
guaranteed to be unique and skips the shuffle. Only the remaining candidates are grouped by
SHA-256.

The filter uses two bytes per row, up to ``max_filter_bytes``. Beyond that limit, more false
positives are shuffled, but the result is the same.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import list_array, mix64, runs
from marketpanel.llm.tasks import Batches, arrow_udf_column, documents, materialize
from marketpanel.operators.joins import lookup_join

MAX_FILTER_BYTES = 256 << 20
BITS_PER_ROW = 16
NUM_HASHES = 4
FILTER_BLOCK_BITS = 1 << 16


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared without normalization, and null is treated as empty. Each duplicate group
    keeps the row with the largest id. Null ids rank lowest, and exactly one row is kept on a tie.
    Empty input returns no rows.
    """
    return _mark_duplicates(
        documents(docs, id_col, text_col).select("doc_id", "text"), max_filter_bytes
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns unchanged."""
    df = documents(docs, id_col, text_col).select("doc_id", "text", "original")
    return _mark_duplicates(df, max_filter_bytes).filter("kept").select("original.*")


def build_duplicate_filter(
    df: DataFrame, value_col: str, max_filter_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate matching all duplicates in ``value_col``, with occasional false positives."""
    target_bits = min(df.count() * BITS_PER_ROW, max_filter_bytes * 8)
    slabs = max(1, target_bits // FILTER_BLOCK_BITS)
    merged_blocks = (
        df.select(F.xxhash64(value_col))
        .mapInArrow(
            partial(_build_partial_filters, slabs), "slab long, bits array<int>"
        )
        .groupBy("slab")
        .applyInArrow(_merge_filter_block, "slab long, repeated binary")
        .toArrow()
    )
    repeated_bits = np.zeros((slabs, FILTER_BLOCK_BITS // 8), np.uint8)
    for block_id, bits in zip(merged_blocks["slab"], merged_blocks["repeated"]):
        repeated_bits[block_id.as_py()] = np.frombuffer(bits.as_buffer(), np.uint8)
    broadcast_filter = df.sparkSession.sparkContext.broadcast(repeated_bits.ravel())

    def probe_filter(hashes: pa.Array) -> pa.Array:
        bits = _get_filter_bits(hashes, slabs)
        return pa.array(
            (broadcast_filter.value[bits >> 3] >> (bits & 7) & 1).all(axis=1)
        )

    return arrow_udf_column(probe_filter, "boolean", F.xxhash64(value_col))


def _mark_duplicates(df: DataFrame, max_filter_bytes: int) -> DataFrame:
    is_candidate = build_duplicate_filter(df, "text", max_filter_bytes)
    digest_exprs = ["* EXCEPT (text)", "sha2(text, 256) AS text_sha256"]
    unique_df = (
        df.filter(~is_candidate)
        .selectExpr("*", "doc_id AS keep_id", "1L AS group_size", "true AS kept")
        .selectExpr(*digest_exprs)
    )
    # Materialize so the tie-breaking row ids stay stable across task retries.
    candidates_df = materialize(
        df.filter(is_candidate).selectExpr(
            *digest_exprs, "monotonically_increasing_id() AS row_no"
        )
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row_no")).alias("winner"),
        F.count("*").alias("group_size"),
    )
    marked_df = lookup_join(candidates_df, groups_df, "text_sha256").selectExpr(
        "* EXCEPT (winner, row_no)",
        "winner.doc_id AS keep_id",
        "row_no = winner.row_no AS kept",
    )
    return unique_df.unionByName(marked_df)


def _get_filter_bits(hashes: pa.Array, slabs: int) -> np.ndarray:
    """Return each hash's bit positions, all within one of the filter's ``slabs`` blocks."""
    values = hashes.to_numpy().view(np.uint64)
    bit_offsets = mix64(values).view(np.uint16).reshape(-1, NUM_HASHES)
    return (values % slabs).astype(np.int64)[:, None] * FILTER_BLOCK_BITS + bit_offsets


def _build_partial_filters(slabs: int, batches: Batches) -> Batches:
    """Yield the bits each batch sets, grouped by block and listed at most twice each."""
    for batch in batches:
        bits, counts = np.unique(_get_filter_bits(batch[0], slabs), return_counts=True)
        block_ids, bits = np.divmod(
            bits.repeat(np.minimum(counts, 2)), FILTER_BLOCK_BITS
        )
        starts, _ = runs(block_ids)
        bits_by_block = list_array(np.append(starts, len(bits)), bits.astype(np.int32))
        yield pa.record_batch({"slab": block_ids[starts], "bits": bits_by_block})


def _merge_filter_block(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = sum(
        np.bincount(batch["bits"].flatten(), minlength=FILTER_BLOCK_BITS)
        for batch in batches
    )
    repeated_bits = np.packbits(counts > 1, bitorder="little").tobytes()
    yield pa.record_batch({"slab": [key[0].as_py()], "repeated": [repeated_bits]})
