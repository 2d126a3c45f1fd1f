"""Similarity joins between match keys, implemented as equi-joins on signatures.

Each takes tables of distinct, non-null ``match_key`` values and returns ``key``, ``other_key`` and
the metric. The inputs are read more than once, so they should be materialized. Every candidate
pair is verified against the full strings, so there are no false positives.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import jaccard, trigrams, words
from marketpanel.operators.joins import (
    lookup_join,
    repartition_by_key,
    union_with_label,
)
from marketpanel.runtime.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Keys are split into segments of about two characters. The upper bound limits the number of
# signatures for a very long key by making its segments longer.
MIN_SEGMENTS = 6
MAX_SEGMENTS = 32

# MinHash LSH settings. A pair collides in at least one band with a probability of 98.4 percent
# at a Jaccard similarity of 0.5, and 99.99 percent at 0.6.
NUM_BANDS = 64
HASHES_PER_BAND = 4
BANDS_PER_ROW = 8

# Buckets with more query keys than this are caused by common words and are split by rare trigrams.
# In other buckets, comparing a label with every key is cheaper than shuffling it once per trigram.
CROWDED_BAND = 512

# A bucket with more than this share of all rows is treated as skewed, even with few query keys.
HOT_BAND_SHARE = 0.001

# Labels that share a word are salted into blocks of about this size.
LABELS_PER_BLOCK = 1024


def within_two_edits(keys: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Return all pairs with a Levenshtein ``distance`` of at most 2, with no false negatives.

    Without ``others``, self-join ``keys`` and return each pair once, with ``key < other_key``.

    Two edits affect at most two segments of the other key and change the length of each by at most
    one, so both keys are equal once those segments are removed. A signature covers nearly the whole
    string, so a common prefix such as "Republic of" does not by itself generate candidates.
    """
    deltas = list(product((-1, 0, 1), repeat=2))
    if others is None:
        self_join_deltas = [
            (first, second) for first, second in deltas if first + second >= 0
        ]
        ids = _join_on_signature(
            _build_deletion_signatures(keys, self_join_deltas),
            _build_deletion_signatures(keys),
        )
        pairs = (
            _with_keys(ids, keys, keys)
            .filter("struct(length(key), key) > struct(length(other_key), other_key)")
            .selectExpr(
                "least(key, other_key) AS key", "greatest(key, other_key) AS other_key"
            )
        )
    else:
        ids = _join_on_signature(
            _build_deletion_signatures(keys, deltas), _build_deletion_signatures(others)
        )
        pairs = _with_keys(ids, keys, others)
    distance = f"levenshtein(key, other_key, {MAX_EDIT_DISTANCE}) AS distance"
    return pairs.selectExpr("key", "other_key", distance).filter("distance >= 0")


def _build_deletion_signatures(
    keys: DataFrame, deltas: Sequence[tuple[int, int]] = ((0, 0),)
) -> DataFrame:
    """Build the signatures of each key with two segments deleted.

    Segment boundaries are those of a candidate match of length ``n``. The length deltas ``first``
    and ``second`` are how many characters longer this key is in each deleted segment.
    """
    variants = ", ".join(f"struct({a} AS first, {b} AS second)" for a, b in deltas)

    def offset_sql(segment: str) -> str:
        return f"int(bigint({segment}) * n div pieces)"

    head = f"substr(key, 1, {offset_sql('i')})"
    middle = f"substr(key, {offset_sql('i + 1')} + first + 1, {offset_sql('j')} - {offset_sql('i + 1')})"
    tail = f"substr(key, {offset_sql('j + 1')} + first + second + 1)"
    return (
        repartition_by_key(_with_id(keys), "id")
        .selectExpr("*", f"inline(array({variants}))")
        .selectExpr("*", "length(key) - first - second AS n")
        .filter("n > 0")
        .selectExpr(
            "*",
            f"int(least(greatest(n div 2, {MIN_SEGMENTS}), {MAX_SEGMENTS})) AS pieces",
        )
        .selectExpr("*", "explode(sequence(0, pieces - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, pieces - 1)) AS j")
        .selectExpr("id", f"xxhash64(n, i, j, {head}, {middle}, {tail}) AS signature")
    )


def similar_trigrams(
    keys: DataFrame, others: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Candidate generation may miss a few pairs and is tuned for thresholds of 0.5 and above.
    """
    return find_trigram_candidates(keys, others, threshold).distinct()


def find_trigram_candidates(
    keys: DataFrame, others: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the similar pairs that share a MinHash LSH bucket, with one row per collision.

    Random collisions grow quadratically, so each pair is verified in the task that generates it
    and only matches are shuffled. A bitmap filter prunes most pairs: each bit that differs between
    the two sketches implies a trigram that only one key has (Sandes et al., 2020).
    """
    sides = {"own": keys.select("match_key"), "other": others.select("match_key")}
    signatures = materialize(
        _compute_minhash_bands(union_with_label(sides, "side").toDF("side", "key"))
    )
    bands = signatures.selectExpr(
        "side", "explode_outer(signatures) AS signature", "key"
    )
    large_buckets = materialize(_find_large_buckets(bands))
    large_bucket_rows = materialize(bands.join(large_buckets, "signature"))
    if not large_buckets.filter("is_crowded").isEmpty():
        large_bucket_rows = _split_skewed_buckets(large_bucket_rows, threshold)
    small_bucket_pairs = _pair_small_buckets(
        bands.join(large_buckets, "signature", "left_anti")
    )
    hamming_distance = "bit_count(low ^ other_low) + bit_count(high ^ other_high)"
    max_distance = f"(size + other_size) * {(1 - threshold) / (1 + threshold)}D + 1e-9"
    # A generator computes the trigrams once, rather than at each reference in the similarity.
    gram_sets = F.struct(
        trigrams("key").alias("grams"), trigrams("other_key").alias("other_grams")
    )
    return (
        small_bucket_pairs.unionByName(_pair_large_buckets(large_bucket_rows))
        .filter(f"{hamming_distance} <= {max_distance}")
        .select("key", "other_key", F.inline_outer(F.array(gram_sets)))
        .select("key", "other_key", jaccard("grams", "other_grams").alias("similarity"))
        .filter(f"similarity >= {threshold}")
    )


def _find_large_buckets(bands: DataFrame) -> DataFrame:
    """Find buckets with many query keys (``is_crowded``) or possibly too many rows for one task."""
    counts = bands.filter("side = 'own'").groupBy("signature").count()
    crowded = counts.filter(f"count > {CROWDED_BAND}").selectExpr(
        "signature", "true AS is_crowded"
    )
    heavy_hitters = bands.freqItems(["signature"], HOT_BAND_SHARE).toDF("signatures")
    return (
        crowded.union(heavy_hitters.selectExpr("explode(signatures)", "false"))
        .groupBy("signature")
        .agg(F.expr("bool_or(is_crowded) AS is_crowded"))
    )


def _pair_small_buckets(bands: DataFrame) -> DataFrame:
    """Generate candidate pairs with sketches for the small buckets, which hold nearly all rows.

    Only signatures and keys are shuffled; sketches are computed afterwards. A bucket's left keys
    are collected into one row, so a right key is sketched once per bucket, and only if it joins.
    """
    left, right = _sides(bands)
    buckets = (
        _with_trigram_sketch(repartition_by_key(left, "signature"))
        .groupBy("signature")
        .agg(F.expr("collect_list(struct(key, size, low, high)) AS bucket"))
    )
    joined = _with_trigram_sketch(
        right.join(buckets.hint("merge"), "signature"), "other_"
    )
    return joined.selectExpr("* EXCEPT (bucket)", "inline(bucket)")


def _pair_large_buckets(bands: DataFrame) -> DataFrame:
    """Generate candidate pairs with sketches for the large buckets, leaving join skew to AQE."""
    left, right = _sides(bands)
    return _with_trigram_sketch(left).join(
        _with_trigram_sketch(right, "other_").hint("merge"), "signature"
    )


def _sides(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        bands.filter("side = 'own'").select("signature", "key"),
        bands.filter("side = 'other'").selectExpr("signature", "key AS other_key"),
    )


def _with_trigram_sketch(rows: DataFrame, prefix: str = "") -> DataFrame:
    """Add a 128-bit bitmap sketch (``low`` and ``high``) in which each trigram sets one bit.

    ``size`` includes duplicate trigrams, which can only make the bitmap filter more permissive.
    """
    # UTF-32 is fixed-width, so a trigram can be sliced without scanning the preceding text.
    grams = (
        "transform(sequence(1, length(text) - 11, 4), at -> hash(substr(text, at, 12)))"
    )

    def bitmap_sql(condition: str) -> str:
        return f"aggregate(grams, 0L, (bits, gram) -> if({condition}, bits | shiftleft(1L, gram), bits))"

    return (
        rows.selectExpr("*", f"encode({prefix}key, 'UTF-32') AS text")
        .selectExpr("*", f"{grams} AS grams")
        .selectExpr(
            *rows.columns,
            f"size(grams) AS {prefix}size",
            f"{bitmap_sql('gram < 0')} AS {prefix}low",
            f"{bitmap_sql('gram >= 0')} AS {prefix}high",
        )
    )


def _split_skewed_buckets(bucket_rows: DataFrame, threshold: float) -> DataFrame:
    """Split ``is_crowded`` buckets by giving a key a ``signature`` for each of its rarest trigrams.

    This prefix filter is lossless: similar keys share a trigram within the first ``1 - threshold``
    fraction of each (Xiao et al., 2008). It also spreads the bucket across many tasks.
    """
    skewed = bucket_rows.filter("is_crowded")
    prefix_grams = f"slice(grams, 1, int(size(grams) * {1 - threshold}D + 1e-9) + 1)"
    rebucketed = (
        skewed.join(
            _sort_trigrams_by_frequency(skewed.select("side", "key").distinct()),
            ["side", "key"],
        )
        .selectExpr("*", f"explode({prefix_grams}) AS gram")
        .withColumn("signature", F.xxhash64("signature", "gram"))
        .select(*bucket_rows.columns)
    )
    return bucket_rows.filter("NOT is_crowded").unionByName(rebucketed)


def _sort_trigrams_by_frequency(keys: DataFrame) -> DataFrame:
    """Return each key's ``grams`` sorted by ascending frequency."""
    postings = _hash_trigrams(keys).selectExpr(
        "side", "key", "explode_outer(grams) AS gram"
    )
    return (
        lookup_join(postings, postings.groupBy("gram").count(), "gram", "left")
        .groupBy("side", "key")
        .agg(F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"))
    )


def _hash_trigrams(keys: DataFrame) -> DataFrame:
    """Hash trigrams for faster comparison. Match key trigrams have no hash collisions."""
    return (
        repartition_by_key(keys.filter("length(key) >= 3"), "key")
        .withColumn("grams", trigrams("key"))
        .selectExpr("side", "key", "transform(grams, gram -> xxhash64(gram)) AS grams")
    )


def _compute_minhash_bands(keys: DataFrame) -> DataFrame:
    """Compute the MinHash band ``signatures`` in small batches to stay within codegen limits."""
    bands = ", ".join(
        f"xxhash64({', '.join(f'min(hash(salted, {band}, {n}))' for n in range(HASHES_PER_BAND))})"
        for band in range(BANDS_PER_ROW)
    )
    return (
        _hash_trigrams(keys)
        .selectExpr("*", f"explode(sequence(1, {NUM_BANDS // BANDS_PER_ROW})) AS salt")
        .selectExpr("side", "key", "salt", "explode_outer(grams) AS gram")
        .selectExpr("*", "xxhash64(salt, gram) AS salted")
        .groupBy("side", "key", "salt")
        .agg(F.expr(f"array({bands}) AS signatures"))
    )


def _with_id(keys: DataFrame) -> DataFrame:
    return keys.selectExpr("xxhash64(match_key) AS id", "match_key AS key")


def _join_on_signature(signatures: DataFrame, other_signatures: DataFrame) -> DataFrame:
    """Return ``id`` and ``other_id`` for each shared signature, without shuffling the key strings.

    Forces a sort-merge join: Spark's size estimate ignores the fan-out and could cause a broadcast.
    """
    others = other_signatures.toDF("other_id", "signature").hint("merge")
    return signatures.join(others, "signature").select("id", "other_id")


def _with_keys(ids: DataFrame, keys: DataFrame, others: DataFrame) -> DataFrame:
    return (
        ids.distinct()
        .join(_with_id(keys), "id")
        .join(_with_id(others).toDF("other_id", "other_key"), "other_id")
    )


def containing_all_words(
    keys: DataFrame, others: DataFrame, labels_per_block: int = LABELS_PER_BLOCK
) -> DataFrame:
    """Return pairs where ``other_key`` has every word of ``key``, with an ``extra_words`` count.

    Any match must contain the key's rarest word, so only that word is used as the join key. Even
    that word may be common, so its labels are salted into blocks and the key is replicated to each
    block to spread the work across tasks. ``labels_per_block`` does not affect the result.
    """
    labels = others.select(
        F.expr("match_key AS other_key"), words("match_key").alias("other_words")
    )
    postings = labels.selectExpr("*", "explode(other_words) AS word")
    tokens = keys.select(
        F.expr("match_key AS key"), F.explode(words("match_key")).alias("word")
    )
    rarest = materialize(
        lookup_join(tokens, postings.groupBy("word").count(), "word", "left")
        .groupBy("key")
        .agg(F.expr("min(struct(coalesce(count, 0) AS labels, word)) AS rarest"))
        .filter("rarest.labels > 0")
        .selectExpr(
            "key", "rarest.word", f"ceil(rarest.labels / {labels_per_block}) AS blocks"
        )
    )
    replicated_keys = (
        rarest.selectExpr("*", "explode(sequence(0, blocks - 1)) AS number")
        .selectExpr("key", "xxhash64(word, number) AS block")
        .withColumn("words", words("key"))
    )
    salted_labels = lookup_join(
        postings, rarest.select("word", "blocks").distinct(), "word"
    ).selectExpr(
        "other_key",
        "other_words",
        "xxhash64(word, pmod(xxhash64(other_key), blocks)) AS block",
    )
    return (
        repartition_by_key(replicated_keys, "block")
        .join(repartition_by_key(salted_labels, "block").hint("merge"), "block")
        .filter("size(array_except(words, other_words)) = 0")
        .selectExpr(
            "key", "other_key", "size(other_words) - size(words) AS extra_words"
        )
    )
