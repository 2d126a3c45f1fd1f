"""Pack documents into training sequences so that related documents share a context window.

Documents are routed to shards by their highest-weighted shared term. Each shard builds a BM25 index
using corpus-wide statistics. A seed document starts a window, the index ranks the shard's unused
documents against it, and the top matches fill the window. A document that overflows is split, and
its remainder seeds the next window (as in SPLiCe; Staniszewski et al., 2023).

A partially filled window carries over to the next shard, so only a task's last sequence needs
padding. Texts are shuffled once, and each task keeps one shard in memory at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import runs
from marketpanel.llm.bm25 import CorpusStatistics, Postings, ShardIndex
from marketpanel.llm.byte_pairs import encoder_for
from marketpanel.llm.tasks import Batches, documents, text_slices

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 4 << 20

_SHARDS_PER_TASK = 4
# Per-document overhead added to the text size, so shards of tiny documents also stay small.
_DOCUMENT_BYTES = 256
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``
    tokens, each belonging to exactly one piece. A piece contains ``length`` tokens from position
    ``start`` of document ``doc_id`` and is placed at ``offset`` in sequence ``sequence_id``.
    ``ids`` stores the token ids as little-endian uint32. Sequence ids are unique but not
    consecutive.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with null ids. Empty input returns no rows. The result does not depend on how ``docs`` is
    partitioned, so task retries produce the same pieces. ``tokenizer_path`` points to a
    ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    if sequence_length < 1 or shard_bytes < 1:
        raise ValueError("sequence_length and shard_bytes must be positive")
    texts_df = documents(docs, id_col, text_col).select("doc_id", "row_hash", "text")
    corpus = CorpusStatistics.gather(texts_df)
    estimated_shards = (
        corpus.text_bytes + corpus.documents * _DOCUMENT_BYTES
    ) / shard_bytes
    # Documents with the same route share a partition, so limit routes to a fraction of a shard.
    route_size = max(1, int(corpus.documents / max(estimated_shards, 1) / 4))

    sc = docs.sparkSession.sparkContext
    statistics = sc.broadcast(corpus)
    tokenizer = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))
    pack = partial(
        _pack_shards, statistics, tokenizer, end_id, sequence_length, shard_bytes
    )
    return (
        texts_df.mapInArrow(
            partial(_assign_routes, statistics, route_size),
            "doc_id long, row_hash long, text binary, route long",
        )
        .repartition(max(1, math.ceil(estimated_shards / _SHARDS_PER_TASK)), "route")
        .sortWithinPartitions("route", "doc_id", "row_hash")
        .select("doc_id", "text", F.spark_partition_id().alias("task"))
        .mapInArrow(pack, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build training rows with ``sequence_id``, ``ids``, ``n_tokens`` and piece ``offsets``.

    Each sequence is padded to ``sequence_length`` unless its length is a power of two, which a
    trainer can batch without padding. ``n_tokens`` excludes the padding.
    """
    pad_length_expr = f"if(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens)"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> ids || piece.ids) "
            f"|| unhex(repeat('{pad_hex}', int({pad_length_expr}))) AS ids",
            "n_tokens",
            "pieces.offset AS offsets",
        )
    )


def fill_windows(
    index: ShardIndex, token_counts: list[int], window: int, offset: int = 0
) -> list[int]:
    """Return a shard's document packing order, starting ``offset`` tokens into the first window."""
    used_mask = np.zeros(index.size)
    relevance = used_mask.copy()
    order: list[int] = []
    for _ in range(index.size):
        best_doc = int(relevance.argmax())
        relevance[best_doc] = used_mask[best_doc] = -np.inf
        is_seed = not order or offset == 0 or offset + token_counts[best_doc] > window
        if is_seed:
            relevance = index.scores(best_doc) + used_mask
        order.append(best_doc)
        offset = (offset + token_counts[best_doc]) % window
    return order


def _assign_routes(statistics: Broadcast, route_size: int, batches: Batches) -> Batches:
    """Add a ``route`` partition key: the document's highest-weighted shared term plus a salt.

    A term's document frequency bounds how many documents can be routed by it, and so determines
    the number of salts. Documents without a shared term are distributed pseudo-randomly.
    """
    corpus: CorpusStatistics = statistics.value
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            postings = Postings.of(texts)
            routes = batch["row_hash"][rows].to_numpy().copy()
            weights = corpus.impacts(postings) * (
                corpus.document_frequency[postings.term] > 1
            )
            starts, _ = runs(postings.text)
            # Non-negative floats keep their sort order when their bits are read as integers.
            sort_keys = weights.view(np.int32).astype(np.int64) << 32 | postings.term
            top_terms = np.maximum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            n_salts = -(-corpus.document_frequency[top_terms] // route_size)
            docs_with_terms = postings.text[starts]
            routes[docs_with_terms] = (
                top_terms << 40 | routes[docs_with_terms] % n_salts
            )
            yield batch[rows].append_column("route", pa.array(routes))


def _split_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + np.int64(_DOCUMENT_BYTES)
        )
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)) + 1,
                len(end_offsets),
            )
            buffer.append(batch[start:stop])
            remaining_bytes -= end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _encode(texts: pa.Array, tokenizer: str, end_id: int) -> Iterator[bytes]:
    end_token = end_id.to_bytes(4, "little")
    for _, text_batch in text_slices(texts):
        ids, offsets = encoder_for(tokenizer).encode(text_batch)
        yield from (
            tokens.tobytes() + end_token
            for tokens in np.split(ids.astype("<u4"), offsets[1:-1])
        )


def _pack_shards(
    statistics: Broadcast,
    tokenizer: Broadcast,
    end_id: int,
    window: int,
    shard_bytes: int,
    batches: Batches,
) -> Batches:
    position = 0
    for shard in _split_into_shards(batches, shard_bytes):
        base_sequence_id = shard["task"][0].as_py() << 32
        encoded = list(_encode(shard["text"], tokenizer.value, end_id))
        token_counts = [len(ids) // 4 for ids in encoded]
        index = ShardIndex(shard["text"], statistics.value)
        doc_indices, pieces = [], []
        for doc in fill_windows(index, token_counts, window, position % window):
            start = 0
            while start < token_counts[doc]:
                sequence, offset = divmod(position, window)
                length = min(token_counts[doc] - start, window - offset)
                ids = encoded[doc][4 * start : 4 * (start + length)]
                doc_indices.append(doc)
                pieces.append(
                    (
                        start,
                        length,
                        token_counts[doc],
                        base_sequence_id + sequence,
                        offset,
                        ids,
                    )
                )
                start = start + length
                position = position + length
        column_names = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")
        columns = dict(zip(column_names, zip(*pieces)))
        yield pa.record_batch({"doc_id": shard["doc_id"].take(doc_indices), **columns})
