import math
import random
from itertools import combinations

import numpy as np
import pytest

from marketpanel.llm.string_kernel import Landmarks, SubsequenceKernel
from marketpanel.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults and benign words with similar spellings.
INSULTS = ["grobnik", "snarfwit", "dulgeon", "plonkard", "wazzock"]
SIMILAR_BENIGN_WORDS = ["robnik", "dungeon", "plank", "snarl"]


def generate_document(rng, insult=None):
    sentences = [
        f"{make_random_text(rng, 7)} {rng.choice(SIMILAR_BENIGN_WORDS)}."
        for _ in range(rng.randint(1, 12))
    ]
    if insult:
        sentences.insert(
            rng.randint(0, len(sentences)),
            f"{make_random_text(rng, 4)} {insult} {make_random_text(rng, 3)}.",
        )
    return " ".join(sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    rows = [
        (doc_id, generate_document(rng, toxic and rng.choice(INSULTS)))
        for doc_id, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (9999, 1)]
    return train_toxicity_model(
        table(spark, rows + rows[:9]),
        table(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_subsequence_kernel_matches_brute_force(order):
    def compute_raw_kernel(a, b):
        return sum(
            0.5 ** (i[-1] - i[0] + j[-1] - j[0])
            for i in combinations(range(len(a) + 2), order)
            for j in combinations(range(len(b) + 2), order)
            if [f" {a} "[pos] for pos in i] == [f" {b} "[pos] for pos in j]
        )

    words = ["a", "cat", "cart", "banana", "ananas", "ça", "猫a"]
    expected = [
        [
            compute_raw_kernel(a, b) ** 2
            / (compute_raw_kernel(a, a) * compute_raw_kernel(b, b))
            for b in words[:4]
        ]
        for a in words
    ]
    actual = Landmarks(words[:4], SubsequenceKernel(order, 0.5, 2)).similarities(words)
    assert actual == pytest.approx(np.array(expected), abs=1e-5)


def test_classifies_unseen_documents(model):
    rng = random.Random(1)
    assert (
        min(
            model.scores(
                [generate_document(rng, rng.choice(INSULTS)) for _ in range(200)]
            )
        )
        >= 0.7
    )
    assert max(model.scores([generate_document(rng) for _ in range(400)])) < 0.7


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        " ".join,
        ".".join,
        lambda word: f"{word[:3]}*{word[3:]}",
        lambda word: f"{word[:3]}x{word[3:]}",
        lambda word: word[:5] + word[4:],
        lambda word: f"you/{word}-face",
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    rng = random.Random(2)
    scores = model.scores(
        [generate_document(rng, disguise(word)) for word in INSULTS * 10]
    )
    assert (scores >= 0.7).mean() >= 0.9


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = make_random_text(random.Random(3), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 100_000),
        (4, long_text),
        (5, f"{long_text} grobnik"),
    ]
    docs_df = with_clashing_columns(table(spark, [*rows, (None, "?!"), (2, "")]))
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    filtered_df = drop_toxic(docs_df, model).select("doc_id", "score")
    assert collect_sorted_tuples(filtered_df) == [
        (doc_id, "mine") for doc_id in (1, 2, 2, 3, 4, None)
    ]
    assert score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    constant_model = train_toxicity_model(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert all(
        math.isclose(row.score, share)
        for row in score_toxicity(docs_df, constant_model).collect()
    )
