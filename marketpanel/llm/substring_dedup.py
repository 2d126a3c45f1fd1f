"""Exact substring deduplication using a suffix array sorted by bucket-pointer refinement.

A *window* is the first ``length`` bytes of a suffix. Sorting a suffix array to that depth puts
equal windows in the same bucket, where all but the earliest are duplicates. A suffix array for the
whole corpus would be many times its size, so it is built in partitions that share no window:

1. A window's *anchor* is its minimizer, the q-gram with the smallest hash, so equal windows have
   equal anchors. Consecutive windows with the same anchor form a *segment*. A segment whose anchor
   occurs only once has no duplicates, so its bytes are never shuffled.
2. The remaining segments are bucketed by q-gram. Identical segments are combined before the
   shuffle, and any bucket that is still oversized is split on a longer q-gram.
3. Each task sorts the suffixes of its buckets by bucket-pointer refinement (Schürmann and Stoye,
   2007) and emits the earliest window of every final bucket.
4. Windows from step 2 that were not emitted are removed from their documents.

Hashes only select candidates. Equality is checked on the bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    list_array,
    concat_ranges,
    run_start_mask,
    runs,
)
from marketpanel.llm.tasks import (
    Batches,
    arrow_udf_column,
    documents,
    materialize,
    text_slices,
    rebatch_by_key,
)
from marketpanel.operators.joins import union_all

MIN_LENGTH = 100
BUCKET_SEGMENTS = 1024

# Anchors are counted in hash groups, with one group per this many bytes of text.
_TEXT_BYTES_PER_GROUP = 4 << 20
_KNOWN_REPEAT = 0
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1024

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
_REMOVAL_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, length: long>>"
)


@dataclass(frozen=True)
class _WindowConfig:
    length: int

    @property
    def choices(self) -> int:
        """Number of q-grams per window, and so max windows per segment (one bit each in a long)."""
        return min(64, max(1, self.length * 2 // 3))

    @property
    def gram(self) -> int:
        return self.length - self.choices + 1


class _Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray  # byte offset of the anchor within the segment


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = MIN_LENGTH,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never
    cross document boundaries, and are matched against the original input.

    Returns one row per input row with ``doc_id``, ``removed_spans`` (the maximal removed ranges,
    as byte ``start`` and ``length``) and ``kept_bytes`` (the exact remaining bytes of its UTF-8).

    Null text is treated as empty. Null ids sort last, and different texts with the same id have an
    arbitrary but deterministic order. Rows with the same id and text count as one document and get
    the same result. Empty input returns no rows. ``bucket_segments`` limits how much a task must
    sort at once and does not affect the result.
    """
    deduped_df = _remove_repeated_spans(
        documents(docs, id_col, text_col),
        length,
        bucket_segments,
        whole_characters=False,
    )
    return deduped_df.select("doc_id", "cut.removed_spans", "cut.kept_bytes")


def drop_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = MIN_LENGTH,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Return all rows and columns, with the text deduplicated as in ``remove_repeats``.

    Partially removed UTF-8 characters are dropped entirely, and null text stays null.
    """
    docs_df = documents(docs, id_col, text_col)
    empty_or_null = F.when(F.col("original")[text_col].isNotNull(), "")
    docs_df = docs_df.withColumn(
        "original", F.col("original").withField(text_col, empty_or_null)
    )
    deduped_text = F.concat(
        F.col("original")[text_col], F.col("cut.kept_bytes").cast("string")
    )
    return (
        _remove_repeated_spans(docs_df, length, bucket_segments, whole_characters=True)
        .select(F.col("original").withField(text_col, deduped_text).alias("result"))
        .select("result.*")
    )


def _remove_repeated_spans(
    docs_df: DataFrame, length: int, bucket_segments: int, whole_characters: bool
) -> DataFrame:
    if length < 1 or bucket_segments < 1:
        raise ValueError("length and bucket_segments must be positive")
    shape = _WindowConfig(length)
    candidates_df = materialize(_find_repeated_anchors(docs_df, shape))
    segments_df = (
        docs_df.select("row_hash", "doc_id", "text")
        .join(candidates_df, "row_hash")
        .mapInArrow(
            partial(_extract_segments, shape),
            "doc_id long, row_hash long, start long, lead long, segment binary",
        )
    )
    earliest_df = (
        _bucket_segments(segments_df, shape, bucket_segments)
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.asc_nulls_last("doc_id"), "row_hash", "start")
        .mapInArrow(
            partial(_mark_earliest_windows, shape),
            "doc_id long, row_hash long, start long, mask long",
        )
        .groupBy("row_hash")
        .agg(F.collect_list(F.struct("doc_id", "start", "mask")).alias("earliest"))
    )
    matches_df = materialize(candidates_df.join(earliest_df, "row_hash", "left"))
    doc_earliest = F.expr("filter(earliest, found -> found.doc_id <=> doc_id)")
    removal_col = arrow_udf_column(
        partial(_remove_spans_from_texts, shape, whole_characters),
        _REMOVAL_SCHEMA,
        "text",
        "starts",
        doc_earliest,
    )
    return docs_df.join(matches_df, "row_hash", "left").withColumn("cut", removal_col)


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return each suffix's bucket start index in the suffix array sorted to ``depth`` bytes.

    Suffixes are first bucketed by their leading bytes. Each unresolved bucket is then sorted by
    the bucket pointers of the suffixes at a later offset. Those were refined in the previous
    iteration, so the sorted depth doubles each time. The data is treated as zero-padded at the end.
    """
    sorted_depth = min(8, depth)
    keys = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)) >> 8 * (
        8 - sorted_depth
    )
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = positions = np.arange(len(data))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        if sorted_depth == depth:
            break
        is_unresolved = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        suffixes = suffixes[is_unresolved]
        positions = positions[is_unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        sorted_depth += offset
    return pointers[: len(data)]


def _find_repeated_anchors(docs_df: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return, per ``row_hash``, the ``starts`` of segments whose anchor may be duplicated."""
    text_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (
        docs_df.select("row_hash", "text")
        .mapInArrow(
            partial(_list_anchors, shape, text_bytes // _TEXT_BYTES_PER_GROUP + 1),
            "part long, prints array<int>, row_hashes array<long>, starts array<int>",
        )
        .groupBy("part")
        .applyInArrow(_filter_repeated_anchors, "row_hash long, start int")
        .groupBy("row_hash")
        .agg(F.collect_set("start").alias("starts"))
    )


def _bucket_segments(
    segments_df: DataFrame, shape: _WindowConfig, max_bucket_size: int
) -> DataFrame:
    """Assign each segment's earliest copy to a ``bucket`` of at most ``max_bucket_size`` segments.

    Windows whose anchors lie in the same range of ``width`` offsets overlap in all but
    ``width - 1`` bytes, and that overlap is their q-gram. At width 1 it is the window itself.
    """

    def deduplicate_and_bucket(df: DataFrame, width: int) -> DataFrame:
        gram_expr = (
            f"substring(segment, lead % {width} + 1, {shape.length - width + 1})"
        )
        return materialize(
            df.groupBy("segment", "lead")
            .agg(F.expr("min(struct(doc_id IS NULL, doc_id, row_hash, start)) AS at"))
            .selectExpr(
                f"xxhash64({width}, lead div {width}, {gram_expr}) AS bucket",
                *("at.doc_id", "at.row_hash", "at.start", "lead", "segment"),
            )
        )

    bucketed_dfs = []
    segments_df = deduplicate_and_bucket(segments_df, shape.choices)
    for width in (width for width in (8, 1) if width < shape.choices):
        oversized_df = materialize(
            segments_df.groupBy("bucket").count().filter(f"count > {max_bucket_size}")
        )
        if oversized_df.isEmpty():
            break
        bucketed_dfs.append(segments_df.join(oversized_df, "bucket", "left_anti"))
        split_df = _split_segments(
            segments_df.join(oversized_df, "bucket", "left_semi"), shape, width
        )
        segments_df = deduplicate_and_bucket(split_df, width)
    return union_all([*bucketed_dfs, segments_df])


def _split_segments(
    segments_df: DataFrame, shape: _WindowConfig, width: int
) -> DataFrame:
    """Split each segment where its windows' anchor offset crosses a multiple of ``width``."""
    return (
        segments_df.selectExpr(
            "*", f"lead - length(segment) + {shape.length} AS last_lead"
        )
        .selectExpr(
            "*", f"explode(sequence(last_lead div {width}, lead div {width})) AS band"
        )
        .selectExpr(
            "doc_id",
            "row_hash",
            f"least(lead, band * {width} + {width - 1}) AS high",
            f"greatest(last_lead, band * {width}) AS low",
            "start + lead - high AS start",
            f"substring(segment, lead - high + 1, high - low + {shape.length}) AS segment",
        )
        .withColumnRenamed("high", "lead")
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _find_segments(texts: list[bytes], shape: _WindowConfig) -> _Segments:
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchors = np.full(len(data), -1, np.int32)
    for offset in range(0, len(data) - shape.length + 1, _HASH_BATCH_SIZE):
        block = data[offset : offset + _HASH_BATCH_SIZE + shape.length - 1].astype(
            np.uint32
        )
        gram_hashes = _sliding_reduce(
            block, shape.gram, lambda a, b, n: a * (0x9E3779B1 + 2 * n) + b
        )
        keys = (gram_hashes * 0x85EBCA6B).astype(np.int64) << 31 | np.arange(
            offset, offset + len(gram_hashes)
        )
        min_keys = _sliding_reduce(
            keys, shape.choices, lambda a, b, _: np.minimum(a, b)
        )
        anchors[offset : offset + len(min_keys)] = min_keys & 0x7FFFFFFF
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    tail_lengths = np.minimum(np.diff(text_offsets), shape.length - 1)
    anchors[concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = -1
    starts, window_counts = runs(anchors)
    has_anchor = anchors[starts] >= 0
    starts = starts[has_anchor]
    window_counts = window_counts[has_anchor]
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    return _Segments(
        text_indices,
        starts - text_offsets[text_indices],
        window_counts,
        anchors[starts] - starts,
    )


def _iter_candidate_segments(
    texts: pa.Array, starts: pa.Array, shape: _WindowConfig
) -> Iterator[tuple[bytes, _Segments]]:
    """Yield each text with the segments that begin at one of its ``starts``."""
    for row_slice, values in text_slices(texts):
        segments = _find_segments(values, shape)
        text_indices = np.arange(len(values)).repeat(
            starts[row_slice].value_lengths().fill_null(0)
        )
        candidate_keys = np.sort(
            text_indices << 32 | starts[row_slice].flatten().to_numpy()
        )
        segment_keys = segments.text << 32 | segments.start
        is_candidate = (
            np.append(candidate_keys, -1)[np.searchsorted(candidate_keys, segment_keys)]
            == segment_keys
        )
        segments = _Segments(*(column[is_candidate] for column in segments))
        bounds = np.searchsorted(segments.text, np.arange(len(values) + 1)).tolist()
        for text, (start, stop) in zip(values, pairwise(bounds)):
            yield text, _Segments(*(column[start:stop] for column in segments))


def _list_anchors(shape: _WindowConfig, groups: int, batches: Batches) -> Batches:
    """Yield the fingerprint and location of every anchor, packed into one row per group.

    Two occurrences are enough to detect a duplicate. Any more in a batch are marked as known
    repeats and spread across all groups, so a passage shared by every document does not cause skew.
    """
    for batch in batches:
        chunks = []
        for row_slice, texts in text_slices(batch["text"]):
            segments = _find_segments(texts, shape)
            anchor_offsets = (
                lengths_to_offsets([len(text) for text in texts])[segments.text]
                + segments.start
                + segments.lead
            )
            hashes = hash_spans(
                b"".join(texts),
                anchor_offsets,
                np.full(len(anchor_offsets), shape.gram),
            )
            chunks.append(
                (
                    hashes,
                    batch["row_hash"].to_numpy()[row_slice][segments.text],
                    segments.start,
                )
            )
        hashes, row_hashes, starts = map(np.concatenate, zip(*chunks))
        order = np.argsort(hashes)
        repeat_indices = order[2:][hashes[order[2:]] == hashes[order[:-2]]]
        fingerprints = (hashes >> 32).astype(np.int32)
        group_ids = (hashes % groups).astype(np.int64)
        fingerprints[repeat_indices], group_ids[repeat_indices] = (
            _KNOWN_REPEAT,
            repeat_indices % groups,
        )
        order = np.argsort(group_ids, kind="stable")
        group_starts, group_sizes = runs(group_ids[order])
        columns = {
            "prints": fingerprints,
            "row_hashes": row_hashes,
            "starts": starts.astype(np.int32),
        }
        packed = {
            name: list_array(lengths_to_offsets(group_sizes), v[order])
            for name, v in columns.items()
        }
        yield pa.record_batch({"part": group_ids[order[group_starts]], **packed})


def _filter_repeated_anchors(group: pa.Table) -> pa.Table:
    fingerprints, row_hashes, starts = (
        group[name].combine_chunks().flatten().to_numpy()
        for name in ("prints", "row_hashes", "starts")
    )
    order = np.argsort(fingerprints)
    _, counts = runs(fingerprints[order])
    is_repeated = fingerprints == _KNOWN_REPEAT
    is_repeated[order[(counts > 1).repeat(counts)]] = True
    return pa.table({"row_hash": row_hashes[is_repeated], "start": starts[is_repeated]})


def _extract_segments(shape: _WindowConfig, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice, _ in text_slices(batch["text"]):
            chunk, unique_segments = batch[row_slice], {}
            candidates = _iter_candidate_segments(chunk["text"], chunk["starts"], shape)
            for row_index, (text, text_segments) in enumerate(candidates):
                for start, window_count, lead in zip(
                    *(column.tolist() for column in text_segments[1:])
                ):
                    segment = text[start : start + window_count + shape.length - 1]
                    unique_segments.setdefault(
                        (row_index, segment), (row_index, start, lead, segment)
                    )
            if unique_segments:
                row_indices, starts, leads, segments = zip(*unique_segments.values())
                key_columns = {
                    name: chunk[name].take(list(row_indices))
                    for name in ("doc_id", "row_hash")
                }
                yield pa.record_batch(
                    {**key_columns, "start": starts, "lead": leads, "segment": segments}
                )


def _mark_earliest_windows(shape: _WindowConfig, batches: Batches) -> Batches:
    """Yield a ``mask`` of first-occurrence windows for segments sorted by bucket and location."""
    for batch in rebatch_by_key(batches, "bucket", _SORT_BATCH_SIZE):
        window_counts = pc.binary_length(batch["segment"]).to_numpy() - np.int64(
            shape.length - 1
        )
        masks = ~(-2 << (window_counts - 1))
        _, bucket_sizes = runs(batch["bucket"].to_numpy())
        unresolved_indices = np.flatnonzero((bucket_sizes > 1).repeat(bucket_sizes))
        if len(unresolved_indices):
            segments = batch["segment"].take(unresolved_indices).to_pylist()
            offsets = lengths_to_offsets([len(segment) for segment in segments])
            window_counts = window_counts[unresolved_indices]
            window_starts = concat_ranges(offsets[:-1], window_counts)
            buckets = bucket_pointers(b"".join(segments), shape.length)[window_starts]
            is_earliest = np.zeros(len(window_starts), np.int64)
            is_earliest[np.unique(buckets, return_index=True)[1]] = 1
            bits = is_earliest << (window_starts - offsets[:-1].repeat(window_counts))
            masks[unresolved_indices] = np.bitwise_or.reduceat(
                bits, lengths_to_offsets(window_counts)[:-1]
            )
        locations = batch.select(["doc_id", "row_hash", "start"])
        yield locations.append_column("mask", pa.array(masks)).filter(masks != 0)


def _find_removal_spans(
    segments: _Segments, earliest: list[dict], length: int
) -> list[list[int]]:
    """Return the merged ``[start, end]`` spans covered by the segments' duplicate windows."""
    masks = {entry["start"]: entry["mask"] for entry in earliest}
    mask_starts = sorted(masks, reverse=True)
    spans: list[list[int]] = []
    for start, window_count in zip(segments.start.tolist(), segments.windows.tolist()):
        duplicate_mask = (1 << window_count) - 1
        while mask_starts and mask_starts[-1] < start + window_count:
            mask_start = mask_starts.pop()
            duplicate_mask &= ~(masks[mask_start] << (mask_start - start))
        if duplicate_mask:
            # A segment's windows all overlap, so the first and last duplicates define the span.
            span_start = start + (duplicate_mask & -duplicate_mask).bit_length() - 1
            span_end = start + duplicate_mask.bit_length() - 1 + length
            if spans and span_start <= spans[-1][1]:
                spans[-1][1] = span_end
            else:
                spans.append([span_start, span_end])
    return spans


def _remove_spans_from_texts(
    shape: _WindowConfig,
    whole_characters: bool,
    texts: pa.Array,
    starts: pa.Array,
    earliest: pa.Array,
) -> pa.Array:
    deduped_texts, removed_spans = [], []
    for (text, segments), earliest_masks in zip(
        _iter_candidate_segments(texts, starts, shape), earliest
    ):
        spans = _find_removal_spans(
            segments, earliest_masks.as_py() or [], shape.length
        )
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        kept_parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        if whole_characters and spans:
            kept_parts = [part.decode(errors="ignore").encode() for part in kept_parts]
        deduped_texts.append(b"".join(kept_parts))
        removed_spans.append([(start, end - start) for start, end in spans])
    return pa.StructArray.from_arrays(
        [pa.array(deduped_texts, pa.binary()), pa.array(removed_spans, _SPANS_TYPE)],
        ["kept_bytes", "removed_spans"],
    )
