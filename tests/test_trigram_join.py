"""Tests for the trigram join when a common prefix yields many candidates but few similar pairs."""

import random
import string

import pytest

from marketpanel.operators import similarity
from tests.support import (
    create_df,
    collect_sorted_rows,
    settings,
    count_shuffle_bytes,
    count_shuffle_rows,
)


def generate_titled_keys(count: int) -> tuple[list[str], list[str]]:
    """Generate names and labels with a common prefix. Each name is its label plus one letter."""
    rng = random.Random(count)
    stems = ("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count))
    labels = [f"republic of {stem}" for stem in stems]
    return [label + "x" for label in labels[::4]], labels


def generate_unrelated_keys(count: int) -> list[str]:
    """Generate random 16-letter keys, each with 14 trigrams."""
    rng = random.Random(count)
    return ["".join(rng.choices(string.ascii_lowercase, k=16)) for _ in range(count)]


def run_trigram_join(spark, sides):
    return similarity.similar_trigrams(
        *(create_df(spark, "match_key string", zip(keys)) for keys in sides)
    )


@pytest.mark.parametrize("count", [500, 2_000])
def test_shuffles_each_key_about_once_per_band(spark, count):
    sides = generate_titled_keys(count)
    assert count_shuffle_rows(
        run_trigram_join(spark, sides)
    ) < 1.25 * similarity.NUM_BANDS * sum(map(len, sides))


def test_matches_brute_force_with_sketches_and_split_bands(spark, monkeypatch):
    names, labels = generate_titled_keys(400)
    long_key = "".join(random.Random(1).choices(string.ascii_lowercase, k=600))
    names += ["ab", "abcde", "шецария", long_key[:450]]
    labels += ["ab", "abcdx", "шецариа", long_key]
    trigrams = {
        key: {key[i : i + 3] for i in range(len(key) - 2)} for key in names + labels
    }
    scored_pairs = (
        (
            name,
            label,
            len(trigrams[name] & trigrams[label])
            / len(trigrams[name] | trigrams[label]),
        )
        for name in names
        for label in labels
        if trigrams[name]
    )
    expected = sorted(pair for pair in scored_pairs if pair[2] >= 0.5)
    assert ("abcde", "abcdx", 0.5) in expected
    assert collect_sorted_rows(run_trigram_join(spark, (names, labels))) == expected
    monkeypatch.setattr(similarity, "CROWDED_BAND", 0)
    assert collect_sorted_rows(run_trigram_join(spark, (names, labels))) == expected


def test_small_band_shuffles_only_signatures_and_keys(spark):
    keys = generate_unrelated_keys(2_500)
    # A row with only a signature and a key takes 40 bytes; each extra column would add 8.
    sides = keys[:500], keys[490:]
    assert count_shuffle_bytes(
        run_trigram_join(spark, sides)
    ) < 44 * similarity.NUM_BANDS * sum(map(len, sides))


def test_large_band_shuffles_each_key_once_per_rare_trigram(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWDED_BAND", 0)
    keys = generate_unrelated_keys(200)
    # Each key has eight rare trigrams, and finding them shuffles under two extra rows per band.
    assert count_shuffle_rows(
        run_trigram_join(spark, (keys, keys))
    ) < 10 * similarity.NUM_BANDS * 2 * len(keys)


def test_skewed_band_is_split_across_tasks(spark):
    prefix = "most serene and perpetual league of the free towns and united cantons of"
    sides = [prefix], [f"{prefix} {i}" for i in range(2_000)]
    skew_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        pairs_df = run_trigram_join(spark, sides)
        assert len(pairs_df.collect()) == 2_000
    assert "skew=true" in pairs_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_share", [0.0001, 1.0])
def test_handles_repeated_and_non_bmp_characters_in_small_and_large_bands(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(similarity, "HOT_BAND_SHARE", hot_share)
    sides = ["abc", "ab" * 300, "𝔅𝔬𝔯ea"], ["abcd", "abab", "𝔅𝔬𝔯ex"]
    assert collect_sorted_rows(run_trigram_join(spark, sides)) == [
        ("ab" * 300, "abab", 1.0),
        ("abc", "abcd", 0.5),
        ("𝔅𝔬𝔯ea", "𝔅𝔬𝔯ex", 0.5),
    ]
