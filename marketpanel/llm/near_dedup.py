"""Near-duplicate clustering using MinHash, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets form one *node*, and nodes whose signatures match on a band
share an LSH *bucket*. Each candidate pair is compared one batch of hashes at a time, and pruned as
soon as the posterior probability that it meets the threshold falls below ``miss_probability``
(BayesLSH-Lite; Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their full
shingle sets, so there are no false-positive edges.

Clustering needs connectivity rather than every edge, so buckets are not expanded into all pairs:

1. Compare each node with the pivot of each of its buckets. This connects a near-duplicate cluster
   of any size with a few comparisons per member.
2. For buckets that still span several components, compare the cross-component pairs in tiles of
   bounded size. Bucket size is not capped, and tasks emit only the pairs that pass pruning.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    list_array,
    to_matrix,
    mix64,
    concat_ranges,
    run_start_mask,
    runs,
    build_translation_table,
)
from marketpanel.llm.tasks import (
    Batches,
    arrow_udf_column,
    documents,
    materialize,
    text_slices,
    rebatch_by_key,
)
from marketpanel.operators.components import connected_components
from marketpanel.operators.joins import lookup_join

_WORD_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")
_CANDIDATES_SCHEMA = "job long, node long, partners array<long>"
_ROW_KEY = ["id_or_zero", "row_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a two-in-a-million chance of sharing no
    band, and more similar pairs are missed far less often. ``tile_nodes`` bounds task memory and
    does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_hashes: int = 5
    batch_hashes: int = 40
    miss_probability: float = 1e-6
    tile_nodes: int = 256

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def fraction(self) -> Fraction:
        return Fraction(str(self.threshold))

    def reached(self, part, total):
        """Return whether ``part / total`` is at least the threshold, using exact arithmetic."""
        return part * self.fraction.denominator >= total * self.fraction.numerator

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Map the number of hashes compared to the minimum matches needed to avoid pruning.

        Assumes a uniform prior on similarity. Signatures store one byte per hash, so different
        minima collide with probability 1/256.
        """
        similarity = (np.arange(4000) + 0.5) / 4000
        match_prob = similarity + (1 - similarity) / 256
        min_matches = {}
        for batch in range(1, math.ceil(self.hashes / self.batch_hashes) + 1):
            n_compared = min(batch * self.batch_hashes, self.hashes)
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = weight[:, similarity >= self.threshold].sum(
                axis=1
            ) / weight.sum(axis=1)
            min_matches[n_compared] = int(np.argmax(posterior >= self.miss_probability))
        return min_matches

    def survivors(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return indices of the ``(left, right)`` pairs that pass size and signature pruning."""
        a, b = sizes[left], sizes[right]
        active = np.flatnonzero(self.reached(np.minimum(a, b), np.maximum(a, b)))
        matches = np.zeros(len(active), np.int64)
        start = 0
        for stop, min_matches in self.fewest_matches.items():
            batch = signatures[:, start:stop]
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = stop
        return active


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each document is represented by its set
    of word shingles, or by its whole word sequence if that is shorter than a shingle. Two documents
    share an edge when their Jaccard similarity meets the threshold. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true for rows with that id.

    Null, empty or blank text has no shingles and no edges. Null ids sort last. Duplicate rows each
    get the same result. Empty input returns no rows.
    """
    return _cluster_documents(documents(docs, id_col, text_col), similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, preserving all columns."""
    rows = documents(docs, id_col, text_col)
    leaders_df = _cluster_documents(rows, similarity).filter(
        "doc_id <=> leader.doc_id AND row_hash = leader.row_hash"
    )
    return (
        _select_with_row_key(rows, "original")
        .dropDuplicates(_ROW_KEY)
        .join(
            materialize(_select_with_row_key(leaders_df).distinct()),
            _ROW_KEY,
            "left_semi",
        )
        .select("original.*")
    )


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``size`` words as sorted 64-bit hashes."""
    words, offsets = hash_words(texts, _WORD_TRANSLATION_TABLE)
    words_remaining = offsets[1:].repeat(np.diff(offsets)) - np.arange(len(words))
    shingles = words
    for shift in range(1, size):
        shingles = mix64(shingles) + np.roll(words, -shift) * (words_remaining > shift)
    sorted_shingles = (
        np.sort(shingles[start : max(stop - size + 1, min(start + 1, stop))])
        for start, stop in pairwise(offsets.tolist())
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def _select_with_row_key(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.selectExpr("coalesce(doc_id, 0) AS id_or_zero", "row_hash", *columns)


def _cluster_documents(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash``, ``n_shingles`` and cluster ``leader``."""
    signatures_df = materialize(
        rows.select("doc_id", "row_hash", "text")
        .mapInArrow(
            partial(_compute_signatures, similarity),
            "doc_id long, row_hash long, n_shingles long, digest binary, signature binary, "
            "buckets array<long>",
        )
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    sort_key = "struct(doc_id IS NULL AS last, doc_id, row_hash)"
    digest_groups_df = materialize(
        signatures_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row_no").alias("node"), F.expr(f"min({sort_key}) AS leader"))
    )
    nodes = signatures_df.withColumnRenamed("row_no", "node")
    members_df = materialize(
        _find_shared_buckets(nodes.join(digest_groups_df, "node", "left_semi"))
    )

    def verify_edges(checks: DataFrame) -> DataFrame:
        return materialize(_confirm(materialize(checks), nodes, rows, similarity))

    pivot_components_df = materialize(
        connected_components(
            verify_edges(_generate_pivot_candidates(members_df, nodes, similarity))
        )
    )
    components_df = _merge_components(
        pivot_components_df,
        verify_edges(
            _generate_tile_candidates(
                members_df, pivot_components_df, nodes, similarity
            )
        ),
    )

    linked_df = digest_groups_df.join(components_df, "node")
    leaders_df = linked_df.groupBy("component").agg(
        F.min("leader").alias("group_leader")
    )
    node_leaders_df = materialize(lookup_join(components_df, leaders_df, "component"))
    digest_groups_df = digest_groups_df.join(node_leaders_df, "node", "left")
    return signatures_df.join(digest_groups_df, "digest", "left").selectExpr(
        "doc_id",
        "row_hash",
        "n_shingles",
        f"coalesce(group_leader, leader, {sort_key}) AS leader",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for buckets containing more than one node."""
    members_df = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    return members_df.join(materialize(pivots_df.filter("n > 1").drop("n")), "bucket")


def _generate_pivot_candidates(
    members_df: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build verification jobs for the node-pivot pairs that pass signature pruning."""
    pivots_df = nodes.selectExpr(
        "node AS pivot", "signature AS theirs", "n_shingles AS their_size"
    )
    passes_filter = arrow_udf_column(
        partial(_passes_signature_filter, similarity),
        "boolean",
        "signature",
        "theirs",
        "n_shingles",
        "their_size",
    )
    pairs_df = materialize(
        members_df.filter("node <> pivot")
        .select("pivot", "node")
        .distinct()
        .join(pivots_df, "pivot")
        .join(nodes, "node")
        .select("pivot", "node", passes_filter.alias("survives"))
    ).filter("survives")
    job_counts_df = pairs_df.groupBy("pivot").agg(
        F.ceil(F.count("*") / similarity.tile_nodes).alias("jobs")
    )
    pairs_df = lookup_join(pairs_df, job_counts_df, "pivot").selectExpr(
        "xxhash64(pivot, pmod(xxhash64(node), jobs)) AS job", "pivot", "node"
    )
    build_df = pairs_df.selectExpr("job", "pivot AS node").distinct()
    probe_df = pairs_df.selectExpr("job", "node", "array(pivot) AS partners")
    return probe_df.unionByName(build_df, allowMissingColumns=True)


def _generate_tile_candidates(
    members_df: DataFrame,
    components_df: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build verification jobs for same-bucket, cross-component pairs that pass signature pruning.

    Each bucket's nodes are hash-partitioned into blocks: first the ``mixed`` blocks, then the
    blocks of its largest component. A tile is a pair of blocks, at least one of which is mixed.
    """
    members_df = materialize(
        members_df.filter("node <> pivot")
        .join(components_df, "node", "left")
        .selectExpr("bucket", "node", "coalesce(component, node) AS component")
    )
    layouts_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n"),
            F.expr("max(struct(count, component)) AS largest"),
        )
        .filter("n > largest.count")
        .selectExpr(
            "bucket",
            "largest.component AS main",
            f"ceil((n - largest.count) / {similarity.tile_nodes}) AS mixed",
            f"ceil(largest.count / {similarity.tile_nodes}) AS pure",
        )
    )
    block_expr = "if(component = main, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed))"
    other_blocks_expr = (
        "explode(sequence(0, if(component = main, mixed, mixed + pure) - 1))"
    )
    return (
        lookup_join(members_df, layouts_df, "bucket")
        .join(nodes.select("node", "n_shingles", "signature", "buckets"), "node")
        .selectExpr("*", f"{block_expr} AS block", f"{other_blocks_expr} AS other")
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS job",
            "int(sign(block - other)) AS side",
            *("bucket", "node", "component", "n_shingles", "signature", "buckets"),
        )
        .repartition("job")
        .sortWithinPartitions("job", "side", "node")
        .mapInArrow(partial(_prune_tiles, similarity), _CANDIDATES_SCHEMA)
    )


def _confirm(
    checks: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` for candidates whose exact Jaccard similarity meets the threshold.

    Each job lists its build-side nodes (null ``partners``) first, followed by the probe-side nodes
    to compare with them. Each text is therefore shuffled once per job rather than once per pair.
    """
    if checks.isEmpty():
        return checks.selectExpr("node AS a", "node AS b")
    candidate_keys_df = materialize(
        _select_with_row_key(nodes.join(checks, "node", "left_semi"), "node")
    )
    texts_df = materialize(
        _select_with_row_key(rows, "text")
        .dropDuplicates(_ROW_KEY)
        .join(candidate_keys_df, _ROW_KEY)
    )
    return (
        checks.join(texts_df.select("node", "text"), "node")
        .repartition("job")
        .sortWithinPartitions("job", F.col("partners").isNotNull())
        .mapInArrow(partial(_verify_candidates, similarity), "a long, b long")
    )


def _merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` after adding edges, computed on the contracted graph only."""
    if edges_df.isEmpty():
        return components_df
    for endpoint in "ab":
        edges_df = edges_df.join(
            components_df.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        edges_df = edges_df.withColumn(
            endpoint, F.coalesce("component", endpoint)
        ).drop("component")
    merges_df = materialize(connected_components(edges_df.distinct()))
    relabelled_df = components_df.join(
        merges_df.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    ).selectExpr("node", "coalesce(merged, component) AS component")
    return materialize(relabelled_df.unionByName(merges_df).distinct())


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    multipliers = (mix64(np.arange(1, similarity.hashes + 1)) | 1).astype(np.uint32)
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            doc_shingles = shingle_sets(texts, similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in doc_shingles])
            hashes = mix64(np.concatenate(doc_shingles)).astype(np.uint32)
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            minhashes = np.zeros((len(doc_shingles), similarity.hashes), np.uint64)
            minhashes[sizes > 0] = np.transpose(
                [
                    np.minimum.reduceat(hashes * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            mixed_hashes = mix64(minhashes << 32 | multipliers)
            buckets = (
                mixed_hashes.reshape(-1, similarity.band_hashes)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "row_hash": batch["row_hash"][rows],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                    ],
                    "signature": [
                        row.tobytes() for row in mixed_hashes.astype(np.uint8)
                    ],
                    "buckets": list_array(
                        np.arange(len(doc_shingles) + 1) * similarity.bands, buckets
                    ),
                }
            )


def _passes_signature_filter(
    similarity: SimilarityConfig,
    ours: pa.Array,
    theirs: pa.Array,
    size: pa.Array,
    their_size: pa.Array,
) -> pa.Array:
    signatures = np.vstack([to_matrix(ours, np.uint8), to_matrix(theirs, np.uint8)])
    left = np.arange(len(ours))
    sizes = np.concatenate([size, their_size])
    return pa.array(
        np.isin(left, similarity.survivors(signatures, sizes, left, left + len(left)))
    )


def _prune_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Generate and prune the candidate pairs in each tile.

    Sides -1 and 1 are the two blocks of a tile. Side 0 is a block compared with itself.
    """
    for batch in rebatch_by_key(batches, "job", 1024):
        job, side, bucket, node, component, sizes = (
            batch[name].to_numpy()
            for name in ("job", "side", "bucket", "node", "component", "n_shingles")
        )
        starts, lengths = runs(job)
        tile_start = starts.repeat(lengths)
        row = np.arange(len(job))
        left_block_size = np.add.reduceat(side < 0, starts, dtype=np.int64).repeat(
            lengths
        )
        partner_counts = np.select(
            [side == 0, side > 0], [row - tile_start, left_block_size]
        )
        pairs = np.stack(
            [concat_ranges(tile_start, partner_counts), row.repeat(partner_counts)]
        )
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[
            :,
            similarity.survivors(
                to_matrix(batch["signature"], np.uint8), sizes, *pairs
            ),
        ]

        # Deduplicate pairs across bands by keeping each only in the first bucket it shares.
        buckets = to_matrix(batch["buckets"], np.int64)
        tile_band = (buckets == bucket[:, None]).argmax(axis=1)
        for band, keys in enumerate(buckets.T):
            pairs = pairs[
                :, (tile_band[pairs[0]] <= band) | (keys[pairs[0]] != keys[pairs[1]])
            ]

        left, right = pairs
        build_rows, (probe_starts, counts) = np.unique(left), runs(right)
        null_partners = pa.nulls(len(build_rows), pa.list_(pa.int64()))
        probe_partners = list_array(lengths_to_offsets(counts), node[left])
        for indices, partners in (
            (build_rows, null_partners),
            (right[probe_starts], probe_partners),
        ):
            yield pa.record_batch(
                {"job": job[indices], "node": node[indices], "partners": partners}
            )


def _verify_candidates(similarity: SimilarityConfig, batches: Batches) -> Batches:
    current_job, build_shingles = None, {}
    for batch in batches:
        edges = []
        for rows, texts in text_slices(batch["text"]):
            columns = (
                batch[name][rows].to_pylist() for name in ("job", "node", "partners")
            )
            doc_shingles = shingle_sets(texts, similarity.shingle_words)
            for job, node, partners, shingles in zip(*columns, doc_shingles):
                if job != current_job:
                    current_job, build_shingles = job, {}
                if partners is None:
                    build_shingles[node] = shingles
                for partner in partners or ():
                    overlap = len(
                        np.intersect1d(
                            shingles, build_shingles[partner], assume_unique=True
                        )
                    )
                    if similarity.reached(
                        overlap, len(shingles) + len(build_shingles[partner]) - overlap
                    ):
                        edges.append((partner, node))
        if edges:
            yield pa.record_batch(dict(zip("ab", zip(*edges))))
