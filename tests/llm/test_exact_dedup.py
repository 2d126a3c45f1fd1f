import hashlib
import random
from collections import defaultdict

import pytest

from marketpanel.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    build_duplicate_filter,
)
from marketpanel.llm.tasks import documents
from tests.llm.corpus import (
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 1])
def test_duplicate_groups_match_brute_force_even_with_saturated_filter(
    spark, max_filter_bytes
):
    rng = random.Random(1)
    texts = [f"text {rng.randrange(60_000)}" for _ in range(20_000)] + ["hot"] * 10_000
    texts += [None, "", " ", "Hot", "hot ", make_random_text(rng, 300_000)]
    rng.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    actual_df = exact_duplicates(
        table(spark, enumerate(texts)), max_filter_bytes=max_filter_bytes
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected, key=repr)


def test_duplicate_filter_has_low_false_positive_rate(spark):
    input_df = spark.range(0, 50_000, 1, 4).selectExpr("id", "string(id) AS body")
    docs_df = documents(input_df, "id", "body")
    assert docs_df.filter(build_duplicate_filter(docs_df, "text")).count() < 500


def test_deduplicates_identical_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (2, "c"),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text", "kept")) == [
        (1, "a", "mine"),
        (2, "c", "mine"),
        (2, None, "mine"),
        (None, "b", "mine"),
    ]


def test_empty_table(spark):
    assert exact_duplicates(table(spark, [])).isEmpty()
