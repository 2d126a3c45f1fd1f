"""Tests the distributed operators against brute-force results on multi-partition inputs."""

import random
import statistics
import string
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import ordering, similarity
from marketpanel.operators.components import connected_components
from marketpanel.operators.reshape import merge_consistent_years
from marketpanel.operators.scoring import add_minmax_scores
from marketpanel.operators.skyline import find_skyline_candidates, compute_skyline
from tests.support import assert_rows, create_df, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def create_keys_df(spark, keys):
    return create_df(spark, "match_key string", zip(keys))


def is_within_edit_distance(max_edits: int, a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not max_edits:
        return len(a) + len(b) <= max_edits
    return any(
        is_within_edit_distance(max_edits - 1, a[i:], b[j:])
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def filter_pairs_by_edit_distance(pairs):
    return [
        (a, b, sum(not is_within_edit_distance(n, a, b) for n in (0, 1)))
        for a, b in pairs
        if is_within_edit_distance(2, a, b)
    ]


@pytest.fixture(scope="module")
def misspelt_keys():
    """All short strings over two letters, plus random edits of strings of widely varying length."""
    rng = random.Random(7)
    keys = {
        "".join(letters) for n in range(1, 6) for letters in product("ab", repeat=n)
    }
    for length in (6, 7, 11, 12, 13, 14, 25, 63, 64, 65, 66, 400):
        original = "".join(rng.choices("abc ", k=length))
        for _ in range(14):
            key = original
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice([0, len(key), rng.randrange(len(key)), len(key) // 2])
                key = (
                    key[:pos]
                    + rng.choice(["", "a", "z"])
                    + key[pos + rng.randint(0, 1) :]
                )
            keys.add(key)
    return sorted(keys)


def test_edit_distance_self_join_finds_all_pairs(spark, misspelt_keys):
    pairs_df = similarity.within_two_edits(create_keys_df(spark, misspelt_keys))
    assert_rows(pairs_df, filter_pairs_by_edit_distance(combinations(misspelt_keys, 2)))


def test_edit_distance_join_finds_all_pairs(spark, misspelt_keys):
    keys = misspelt_keys[::3]
    pairs_df = similarity.within_two_edits(
        create_keys_df(spark, keys), create_keys_df(spark, misspelt_keys)
    )
    assert_rows(pairs_df, filter_pairs_by_edit_distance(product(keys, misspelt_keys)))


@pytest.mark.parametrize("labels_per_block", [3, similarity.LABELS_PER_BLOCK])
def test_word_containment_join_finds_all_pairs(spark, labels_per_block):
    rng = random.Random(3)
    vocabulary = ["of", "of", "of", "the", "alba", "borea", "cedra", "north"]
    labels = {" ".join(rng.choices(vocabulary, k=rng.randint(1, 6))) for _ in range(80)}
    keys = {
        " ".join(rng.choices([*vocabulary, "unseen"], k=rng.randint(1, 3)))
        for _ in range(40)
    }
    expected = [
        (key, label, len(set(label.split()) - set(key.split())))
        for key, label in product(keys, labels)
        if set(key.split()) <= set(label.split())
    ]
    join_inputs = create_keys_df(spark, keys), create_keys_df(spark, labels)
    assert_rows(
        similarity.containing_all_words(*join_inputs, labels_per_block), expected
    )


def test_labels_with_a_frequent_word_are_spread_across_partitions(spark):
    labels_df = create_keys_df(spark, [f"republic of land{i}" for i in range(3_000)])
    pairs_df = similarity.containing_all_words(
        create_keys_df(spark, ["republic"]), labels_df, 50
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 1_000


def test_year_is_consistent_if_non_null_values_match_after_cast(spark):
    rows = [("a", 1.2, 5.0, None), ("a", 1.7, 6.0, None), ("a", None, 5.0, None)]
    rows += [("b", 1.0, 2.0, 3.0)]
    wide_df = create_df(spark, "code string, y1 double, y2 double, y3 double", rows)
    assert_rows(
        merge_consistent_years(wide_df, "code", "bigint"),
        [("a", 1, None, None), ("b", 1, 2, 3)],
    )
    assert_rows(
        merge_consistent_years(wide_df.select("code"), "code", "bigint"),
        [("a",), ("b",)],
    )


def test_match_key_trigrams_have_no_hash_collisions(spark):
    trigrams = [
        "".join(chars)
        for chars in product(string.ascii_lowercase + string.digits + " ", repeat=3)
    ]
    assert create_keys_df(spark, trigrams).select(
        F.xxhash64("match_key")
    ).distinct().count() == len(trigrams)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-9, -9)]
    groups = connected_components(create_df(spark, "a int, b int", edges)).groupBy(
        "component"
    )
    components = groups.agg(F.sort_array(F.collect_list("node"))).collect()
    assert all(component in nodes for component, nodes in components)
    assert sorted(nodes for _, nodes in components) == [
        [-9],
        [-3, -2, -1],
        [*range(300)],
        [*range(1000, 1200)],
    ]


@pytest.mark.parametrize("points_per_cell", [3, 10_000])
@pytest.mark.parametrize("shape", ["independent", "opposed"])
def test_skyline_matches_brute_force(spark, shape, points_per_cell):
    rng = random.Random(11)
    points = [[rng.randrange(12) / 11 for _ in range(4)] for _ in range(500)]
    if shape == "opposed":
        points = [
            [a, b, 0.0, 2 - a - b + rng.choice([0, 0.05])] for a, b, _, _ in points
        ]
    points += points[:50]

    def is_dominated(point):
        return any(
            other != point and all(map(float.__ge__, other, point)) for other in points
        )

    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    df = create_df(spark, "id int, a double, b double, c double, d double", rows)
    expected = [row for row in rows if not is_dominated(list(row[1:]))]
    assert_rows(compute_skyline(df, list("abcd"), points_per_cell), expected)


def test_skyline_comparisons_scale_near_linearly_on_anticorrelated_scores(spark):
    def count_comparisons(num_rows: int) -> int:
        random_df = spark.range(0, num_rows, 1, 4).selectExpr(
            "rand(1) a", "rand(20) b", "rand(300) c"
        )
        points, candidates = find_skyline_candidates(
            random_df.selectExpr("*", "3 - a - b - c AS d"), list("abcd")
        )
        return points.join(candidates, F.expr("threatened = cell")).count()

    small_count = count_comparisons(10_000)
    large_count = count_comparisons(40_000)
    assert large_count < 6 * small_count and large_count < 200 * 40_000


def test_trigram_candidates_scale_near_linearly_with_frequent_words(spark):
    def count_candidates(num_labels: int) -> int:
        rng = random.Random(num_labels)
        templates = ["republic of {}", "{} islands", "kingdom of {}"]
        stems = (
            "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(num_labels)
        )
        labels = [rng.choice(templates).format(stem) for stem in stems]
        join_inputs = create_keys_df(
            spark, [label + "x" for label in labels[::4]]
        ), create_keys_df(spark, labels)
        true_matches = similarity.similar_trigrams(*join_inputs).filter(
            "key = other_key || 'x'"
        )
        assert true_matches.count() == num_labels // 4
        return similarity.find_trigram_candidates(*join_inputs).distinct().count()

    small_count = count_candidates(500)
    large_count = count_candidates(2_000)
    assert large_count < 6 * small_count and large_count < 3 * 2_000 // 4


def test_ranking_handles_skewed_group_with_many_ties(spark):
    rng = random.Random(2)
    rows = [(rng.choice("hhhhabc"), rng.randrange(3), row_id) for row_id in range(3000)]
    expected = [
        (*row, rank)
        for group in "habc"
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: -r[1]), 1
        )
    ]
    df = create_df(spark, "g string, score int, id int", rows)
    order = [F.desc("score"), "id"]
    assert_rows(ordering.rank_rows(df, order, by=["g"]), expected)
    assert_rows(
        ordering.top_k(df, order, 5, by=["g"]),
        [row for row in expected if row[-1] <= 5],
    )


@pytest.mark.parametrize("count", [0, 1, 100, 101])
def test_exact_median(spark, count):
    values = [float(i**2 % 37) for i in range(count)]
    df = create_df(spark, "id int, x double", enumerate([*values, None]))
    assert collect_sorted_rows(ordering.exact_median(df, "x", "id")) == [
        (statistics.median(values) if values else None,)
    ]


def test_minmax_scores_ignore_nulls_and_use_fallback_for_zero_range(spark):
    df = create_df(
        spark, "g string, x int", [("a", 1), ("a", 5), ("a", None), ("b", 2)]
    )
    assert_rows(
        add_minmax_scores(df, {"score": "x"}),
        [("a", 1, 0.0), ("a", 5, 1.0), ("a", None, None), ("b", 2, 0.25)],
    )
    assert_rows(
        add_minmax_scores(df, {"score": "x"}, by=["g"]).filter("g = 'b'"),
        [("b", 2, None)],
    )
    assert_rows(
        add_minmax_scores(df.filter("g = 'b'"), {"score": "x"}, flat=0), [("b", 2, 0.0)]
    )
