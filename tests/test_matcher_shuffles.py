"""Tests the ML name matcher's shuffle volume when register labels share many trigrams by chance."""

import random

from pyspark.sql import DataFrameWriter

from marketpanel.learning.name_matcher import propose_matches
from tests.support import assert_rows, create_df, count_shuffle_rows


def test_pairs_with_incidental_trigram_overlap_are_not_shuffled(spark, monkeypatch):
    # Synthetic names, built from a small set of syllables and one common word.
    rng = random.Random(4)
    syllables = [consonant + vowel for consonant in "bdklmr" for vowel in "aeiou"]
    stems = sorted({"".join(rng.choices(syllables, k=5)) for _ in range(3_000)})
    register = create_df(
        spark, "iso3 string, country_name string", ((s, f"{s} isles") for s in stems)
    )
    expected = [(f"{stem} isle", stem) for stem in stems[::2]]
    unresolved_rows = ((name, "unresolved") for name, _ in expected)
    resolution = create_df(
        spark, "source_name string, status string, iso3 string", unresolved_rows
    )
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffle_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert_rows(propose_matches(resolution, register).drop("confidence"), expected)
    assert sum(shuffle_counts) < 300 * (len(stems) + len(expected))
