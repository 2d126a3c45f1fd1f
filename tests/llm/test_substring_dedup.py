import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketpanel.llm.substring_dedup import (
    bucket_pointers,
    drop_repeats,
    remove_repeats,
)
from tests.llm.corpus import (
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)


def brute_force_substring_dedup(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, kept_bytes, [(run[0], len(run)) for run in removed_runs])
        )
    return results


def outcome(df):
    return sorted(
        (row.doc_id, bytes(row.kept_bytes), [tuple(span) for span in row.removed_spans])
        for row in df.collect()
    )


@given(st.text("ab\0", max_size=80).map(str.encode), st.integers(1, 40))
def test_bucket_pointers_match_suffix_ranks(data, depth):
    windows = [
        data[start : start + depth].ljust(depth, b"\0") for start in range(len(data))
    ]
    assert bucket_pointers(data, depth).tolist() == [
        sorted(windows).index(w) for w in windows
    ]


@pytest.mark.parametrize(
    ("length", "bucket_segments"), [(100, 1024), (100, 2), (13, 3), (2, 1024), (300, 4)]
)
def test_substring_dedup_matches_brute_force(spark, length, bucket_segments):
    rng = random.Random(length)
    passages = [make_random_text(rng, num_words) for num_words in (8, 14, 17, 60, 200)]
    texts = [
        "".join(
            rng.choice([make_random_text(rng, rng.randrange(30)), *passages])
            for _ in range(4)
        )
        for _ in range(120)
    ]
    min_match = "".join(rng.choices("0123456789", k=length))
    texts += [
        None,
        "",
        "a" * 5000,
        "ab" * 700,
        "é" * 333,
        texts[0],
        make_random_text(rng, 20_000) * 2,
    ]
    texts += [
        min_match,
        f"<{min_match}>",
        f"({min_match[:-1]})",
        min_match[: length // 2],
        min_match[length // 2 :],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeats(
        table(spark, rows), length=length, bucket_segments=bucket_segments
    )
    assert outcome(result_df) == brute_force_substring_dedup(rows, length)


def test_text_omits_partially_removed_multibyte_characters(spark):
    shared_text = make_random_text(random.Random(0), 40)
    rows = [(1, f"é{shared_text}é"), (2, f"start ũ{shared_text}ü end")]
    deduplicated_row = remove_repeats(table(spark, rows)).filter("doc_id = 2").first()
    assert bytes(deduplicated_row.kept_bytes) == b"start \xc5\xbc end"
    assert (
        drop_repeats(table(spark, rows)).filter("doc_id = 2").first().text
        == "start  end"
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rng = random.Random(0)
    text_a = make_random_text(rng, 40)
    text_b = make_random_text(rng, 40)
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a + "!"),
        (1, text_b),
        (2, text_b),
        (3, None),
    ]
    result_df = drop_repeats(with_clashing_columns(table(spark, rows)))
    expected = [(1, text_a), (1, text_a), (None, "!"), (1, text_b), (2, ""), (3, None)]
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == sorted(
        expected, key=repr
    )
    assert collect_sorted_tuples(
        result_df.select("kept_bytes", "cut", "`a.b`").distinct()
    ) == [("mine",) * 3]


def test_empty_table(spark):
    assert remove_repeats(table(spark, [])).isEmpty()
