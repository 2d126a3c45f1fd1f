import random
import re
from itertools import combinations

import numpy as np
import pytest

from marketpanel.llm import near_dedup
from marketpanel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.corpus import (
    WORDS,
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (d, len(shingles[d]), min(components[d]), d == min(components[d]))
            for d in shingles
        ),
        key=repr,
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


@pytest.mark.parametrize("tile_nodes", [256, 5])
def test_connected_components_match_brute_force(spark, tile_nodes):
    rng = random.Random(tile_nodes)
    base_text = make_random_text(rng, 140)
    passage = make_random_text(rng, 100)
    long_text = make_random_text(rng, 60_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)]
    for _ in range(40):
        # The shared passage causes LSH bucket collisions across pairs, but texts match only within a pair.
        pair_prefix = f"{passage} {make_random_text(rng, 9)}"
        texts += [
            f"{pair_prefix} {make_random_text(rng, 17)}",
            f"{pair_prefix} {make_random_text(rng, 17)}",
        ]
    chain_words = make_random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    letters = "a b c d e f g h i".split()
    texts += [
        " ".join(letters[:7]),
        " ".join(letters[:8]),
        "q r s t u v",
        "q r s t u v w",
    ]
    texts += [
        None,
        "",
        " \n",
        "One Two",
        "one\ttwo",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = near_duplicates(
        table(spark, rows), similarity=SimilarityConfig(tile_nodes=tile_nodes)
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_dedup(rows)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_confirm = near_dedup._confirm

    def spy_confirm(candidates_df, *args):
        comparison_counts.append(candidates_df.selectExpr("explode(partners)").count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", spy_confirm)
    rng = random.Random(0)
    base_text = make_random_text(rng, 200)
    rows = [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(3000)]
    assert near_duplicates(table(spark, rows)).filter("kept").count() == 1
    assert sum(comparison_counts) < 20 * len(rows)


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.75, 0.9999, 1), (0.45, 0, 0.001)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    num_pairs = 50_000
    left, noise = rng.integers(256, size=(2, num_pairs, config.hashes), dtype=np.uint8)
    right = np.where(rng.random(left.shape) < similarity, left, noise)
    indices = np.arange(num_pairs)
    retained_pairs = config.survivors(
        np.vstack([left, right]), np.ones(2 * num_pairs), indices, indices + num_pairs
    )
    assert least <= len(retained_pairs) / num_pairs <= most


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    rng = random.Random(0)
    text_a = make_random_text(rng, 100)
    text_b = make_random_text(rng, 100)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a + " x"),
        (None, text_b),
        (None, text_b + " x"),
    ]
    docs_df = with_clashing_columns(table(spark, [*rows, (6, None), (7, None)]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "node")) == [
        (n, "mine") for n in (5, 6, 7, None)
    ]


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).isEmpty()
