"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so large clusters do not cause skew. The index is a
regular table with one row per shard. Each query block is searched against every shard, candidates
are rescored in double precision, and the per-shard top-k results are merged.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import lengths_to_offsets, to_matrix, concat_ranges, runs
from marketpanel.llm.hnsw import Graph
from marketpanel.llm.tasks import ship_package, materialize
from marketpanel.operators.ordering import top_k

SHARD_VECTORS = 16_384
QUERY_BLOCK_SIZE = 4096

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_INDEX_SCHEMA = (
    "shard int, dimensions int, degree int, vectors binary, neighbours binary, ids binary, "
    "id_bounds binary"
)


def filter_valid_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return ``id``, ``vector`` and ``dimensions`` for rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero, or contain a null or
    non-finite component. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    ship_package(df.sparkSession)
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x <> 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 16,
    beam: int = 100,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Build a sharded HNSW index over the vectors that pass ``filter_valid_vectors``.

    The index can be saved as a table and reused. Identical vectors in a shard are deduplicated into
    one node that stores all their ids.
    """
    if degree < 2 or beam < 1 or shard_vectors < 1:
        raise ValueError(
            "degree must be at least 2, and beam and shard_vectors positive"
        )
    vectors_df = materialize(filter_valid_vectors(df, id_col, vector_col))
    n_shards = max(1, math.ceil(vectors_df.count() / shard_vectors))
    return materialize(
        vectors_df.withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(lambda shard: _build_shard(degree, beam, shard), _INDEX_SCHEMA)
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 256,
    exclude_self: bool = True,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each valid query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact
    inner product, with ties broken by the smaller id. A query is compared only with vectors of the
    same dimension, and ``exclude_self`` skips the vector with the query's own id. If fewer than
    ``k`` vectors are eligible, all are returned. An empty index or query table returns no rows.
    """
    queries_df = materialize(filter_valid_vectors(queries_df, id_col, vector_col))
    n_blocks = max(1, math.ceil(queries_df.count() / query_block))
    max_shard_id = index_df.agg(F.max("shard")).first()[0] or 0
    replicated_queries_df = queries_df.selectExpr(
        "*",
        f"pmod(xxhash64(id), {n_blocks}) AS block",
        f"explode(sequence(0, {max_shard_id})) AS shard",
    )
    replicated_index_df = index_df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    search = partial(_search_shard, k, max(beam, k + 1), exclude_self)
    group_keys = ("shard", "dimensions", "block")
    candidates_df = (
        replicated_index_df.groupBy(*group_keys)
        .cogroup(replicated_queries_df.groupBy(*group_keys))
        .applyInArrow(lambda shard, block: search(shard, block), _RESULT_SCHEMA)
    )
    ranked_df = top_k(candidates_df, [F.desc("score"), "vec_id"], k, by=["query_id"])
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _build_shard(degree: int, beam: int, shard: pa.Table) -> pa.Table:
    ids = shard["id"].to_numpy()
    vectors = to_matrix(shard["vector"].combine_chunks(), np.float64)
    unique_vectors, node_idx = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[np.argsort(permutation)]
    node_idx = permutation[node_idx.ravel()]
    arrays = {
        "vectors": unique_vectors,
        "neighbours": Graph.build(unique_vectors, degree, beam).neighbours,
        "ids": ids[np.lexsort([ids, node_idx])],
        "id_bounds": lengths_to_offsets(np.bincount(node_idx)),
    }
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "dimensions": shard["dimensions"][:1],
            "degree": pa.array([degree], pa.int32()),
            **{name: [values.tobytes()] for name, values in arrays.items()},
        }
    )


def _search_shard(
    k: int, beam: int, exclude_self: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    query_ids = np.zeros(0, np.int64)
    candidate_ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if shard.num_rows and block.num_rows:
        index_row = shard.to_pylist()[0]
        vectors = np.frombuffer(index_row["vectors"]).reshape(
            -1, index_row["dimensions"]
        )
        ids, offsets = (
            np.frombuffer(index_row[name], np.int64) for name in ("ids", "id_bounds")
        )
        graph = Graph(
            vectors,
            index_row["degree"],
            np.frombuffer(index_row["neighbours"], np.int32),
        )
        queries = to_matrix(block["vector"].combine_chunks(), np.float64)

        # The graph ranks in single precision, so over-fetch candidates and rescore them exactly.
        nearest = graph.search(queries, beam)[:, : 2 * (k + 1)]
        query_idx = np.nonzero(nearest >= 0)[0]
        node_idx = nearest[nearest >= 0]
        exact_scores = sum(
            q[query_idx] * v[node_idx] for q, v in zip(queries.T, vectors.T)
        )
        id_counts = np.minimum(np.diff(offsets)[node_idx], k + 1)
        query_ids = block["id"].to_numpy()[query_idx].repeat(id_counts)
        candidate_ids = ids[concat_ranges(offsets[node_idx], id_counts)]
        scores = exact_scores.repeat(id_counts)

    order = np.lexsort([candidate_ids, -scores, query_ids])
    if exclude_self:
        order = order[query_ids[order] != candidate_ids[order]]
    starts, counts = runs(query_ids[order])
    top_idx = order[concat_ranges(starts, np.minimum(counts, k))]
    return pa.table(
        {
            "query_id": query_ids[top_idx],
            "vec_id": candidate_ids[top_idx],
            "score": scores[top_idx],
        }
    )
